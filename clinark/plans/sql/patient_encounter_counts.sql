SELECT p.patient_id, count(e.encounter_key) AS encounters, min(e.start_date) AS first_start,
       max(e.start_date) AS last_start
FROM patient_dim p LEFT JOIN encounter_dim e ON p.patient_key = e.patient_key
GROUP BY p.patient_id
