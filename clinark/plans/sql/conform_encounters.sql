SELECT id AS encounter_id, patient AS patient_id,
       CAST(timezone('UTC', start) AS DATE) AS start_date, CAST(timezone('UTC', stop) AS DATE) AS end_date,
       encounterclass AS encounter_class, code, reasoncode AS reason_code,
       CAST(base_encounter_cost AS FLOAT) AS base_encounter_cost, CAST(total_claim_cost AS FLOAT) AS total_claim_cost,
       CAST(payer_coverage AS FLOAT) AS payer_coverage
FROM encounters
