WITH update_versions AS (
    SELECT DISTINCT id, patient, start, stop, organization, provider, payer, encounterclass, code,
           reasoncode, base_encounter_cost, total_claim_cost, payer_coverage
    FROM encounter_updates
), new_versions AS (
    SELECT * FROM update_versions
    WHERE id NOT IN (SELECT encounter_id FROM encounter_dim) AND id NOT IN (SELECT id FROM encounter_conflicts)
), new_conflicts AS (
    SELECT id FROM new_versions GROUP BY id HAVING count(*) >= 2
), class_after AS (
    SELECT encounter_class_key, description FROM encounter_class_dim
    UNION ALL
    SELECT CAST((SELECT max(encounter_class_key) FROM encounter_class_dim) + row_number() OVER (ORDER BY v) AS INTEGER), v
    FROM (SELECT DISTINCT encounterclass AS v FROM encounter_updates
          WHERE encounterclass IS NOT NULL AND encounterclass NOT IN (SELECT description FROM encounter_class_dim))
), new_rows AS (
    SELECT v.id AS encounter_id,
           CAST((SELECT max(encounter_key) FROM encounter_dim) + row_number() OVER (ORDER BY v.id) AS BIGINT)
               AS encounter_key,
           p.patient_key,
           CAST(timezone('UTC', v.start) AS DATE) AS start_date,
           CAST(timezone('UTC', v.stop) AS DATE) AS end_date,
           COALESCE(c.encounter_class_key, 0) AS encounter_class_key
    FROM new_versions v
    JOIN patient_dim p ON v.patient = p.patient_id
    LEFT JOIN class_after c ON v.encounterclass = c.description
    WHERE v.id NOT IN (SELECT id FROM new_conflicts)
)
SELECT encounter_id, encounter_key, patient_key, start_date, end_date, encounter_class_key FROM encounter_dim
UNION ALL
SELECT * FROM new_rows
