SELECT f.procedure_fact_key, e.encounter_id, p.patient_id, d.code, d.description,
       f.procedure_start_date, e.start_date AS encounter_start
FROM procedure_fact f
JOIN encounter_dim e ON f.encounter_key = e.encounter_key
JOIN patient_dim p ON f.patient_key = p.patient_key
JOIN procedure_dim d ON f.procedure_key = d.procedure_key
