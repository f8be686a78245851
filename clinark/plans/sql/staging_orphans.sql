WITH ids AS (SELECT DISTINCT id FROM patients), encs AS (SELECT DISTINCT id FROM encounters),
counts AS (
    SELECT 'encounters' AS table_name, 'unknown_patient' AS reason, count(*) AS row_count
    FROM encounters WHERE patient IS NULL OR patient NOT IN (SELECT id FROM ids)
    UNION ALL SELECT 'conditions', 'unknown_patient', count(*) FROM conditions WHERE patient IS NULL OR patient NOT IN (SELECT id FROM ids)
    UNION ALL SELECT 'conditions', 'unknown_encounter', count(*) FROM conditions WHERE encounter IS NULL OR encounter NOT IN (SELECT id FROM encs)
    UNION ALL SELECT 'conditions', 'null_code', count(*) FROM conditions WHERE code IS NULL
    UNION ALL SELECT 'medications', 'unknown_patient', count(*) FROM medications WHERE patient IS NULL OR patient NOT IN (SELECT id FROM ids)
    UNION ALL SELECT 'medications', 'unknown_encounter', count(*) FROM medications WHERE encounter IS NULL OR encounter NOT IN (SELECT id FROM encs)
    UNION ALL SELECT 'medications', 'null_code', count(*) FROM medications WHERE code IS NULL
    UNION ALL SELECT 'procedures', 'unknown_patient', count(*) FROM procedures WHERE patient IS NULL OR patient NOT IN (SELECT id FROM ids)
    UNION ALL SELECT 'procedures', 'unknown_encounter', count(*) FROM procedures WHERE encounter IS NULL OR encounter NOT IN (SELECT id FROM encs)
    UNION ALL SELECT 'procedures', 'null_code', count(*) FROM procedures WHERE code IS NULL
)
SELECT table_name, reason, row_count FROM counts WHERE row_count > 0
