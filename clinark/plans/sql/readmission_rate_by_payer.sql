WITH payer_members AS (
    SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS payer_key, v AS description
    FROM (SELECT DISTINCT payer AS v FROM encounters WHERE payer IS NOT NULL AND payer <> 'Unknown')
), encounter_payer AS (
    SELECT e.encounter_key, COALESCE(m.payer_key, 0) AS payer_key
    FROM encounter_dim e
    JOIN (SELECT DISTINCT id, payer FROM encounters) x ON e.encounter_id = x.id
    LEFT JOIN payer_members m ON x.payer = m.description
)
SELECT ep.payer_key, py.name AS payer_name, count(*) AS encounters, count_if(f.readmitted) AS readmissions,
       CAST(count_if(f.readmitted) AS DOUBLE) / count(*) AS readmission_rate
FROM encounter_fact f JOIN encounter_payer ep ON f.encounter_key = ep.encounter_key
LEFT JOIN payer_members m ON ep.payer_key = m.payer_key
LEFT JOIN payers py ON py.id = m.description
GROUP BY ep.payer_key, py.name
