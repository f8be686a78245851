SELECT 'staging.patients' AS table_name, true AS "exists", count(*) AS row_count FROM patients
UNION ALL SELECT 'staging.conditions', true, count(*) FROM conditions
UNION ALL SELECT 'staging.medications', true, count(*) FROM medications
UNION ALL SELECT 'staging.procedures', true, count(*) FROM procedures
UNION ALL SELECT 'staging.encounters', true, count(*) FROM encounters
UNION ALL SELECT 'staging.allergies', false, CAST(NULL AS BIGINT)
