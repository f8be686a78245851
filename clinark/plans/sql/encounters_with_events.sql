SELECT e.encounter_key,
       e.encounter_key IN (SELECT encounter_key FROM diagnosis_fact) AS has_diagnosis,
       e.encounter_key IN (SELECT encounter_key FROM medication_fact) AS has_medication,
       e.encounter_key IN (SELECT encounter_key FROM procedure_fact) AS has_procedure
FROM encounter_dim e
