WITH provider_members AS (
    SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS provider_key, v AS description
    FROM (SELECT DISTINCT provider AS v FROM encounters WHERE provider IS NOT NULL AND provider <> 'Unknown')
), encounter_provider AS (
    SELECT e.encounter_key, COALESCE(m.provider_key, 0) AS provider_key
    FROM encounter_dim e
    JOIN (SELECT DISTINCT id, provider FROM encounters) x ON e.encounter_id = x.id
    LEFT JOIN provider_members m ON x.provider = m.description
), named AS (
    SELECT id, name, speciality FROM providers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS FIRST, speciality NULLS FIRST) = 1
)
SELECT ep.provider_key, n.name AS provider_name, n.speciality, count(*) AS encounters,
       count_if(f.readmitted) AS readmissions, CAST(count_if(f.readmitted) AS DOUBLE) / count(*) AS readmission_rate
FROM encounter_fact f JOIN encounter_provider ep ON f.encounter_key = ep.encounter_key
LEFT JOIN provider_members m ON ep.provider_key = m.provider_key
LEFT JOIN named n ON n.id = m.description
GROUP BY ep.provider_key, n.name, n.speciality
