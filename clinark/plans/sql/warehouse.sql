-- The clinical warehouse and feature table written as plain SQL (DuckDB
-- dialect) over the raw extracts, as common table expressions.  Each query's
-- own file holds only its final SELECT; tests prepend these definitions and
-- compare the result with the Spark job of the same name.
gender_dim AS (
    SELECT 0 AS gender_key, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER), v
    FROM (SELECT DISTINCT gender AS v FROM patients WHERE gender IS NOT NULL AND gender <> 'Unknown')
),
race_dim AS (
    SELECT 0 AS race_key, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER), v
    FROM (SELECT DISTINCT race AS v FROM patients WHERE race IS NOT NULL AND race <> 'Unknown')
),
ethnicity_dim AS (
    SELECT 0 AS ethnicity_key, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER), v
    FROM (SELECT DISTINCT ethnicity AS v FROM patients WHERE ethnicity IS NOT NULL AND ethnicity <> 'Unknown')
),
encounter_class_dim AS (
    SELECT 0 AS encounter_class_key, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER), v
    FROM (SELECT DISTINCT encounterclass AS v FROM encounters
          WHERE encounterclass IS NOT NULL AND encounterclass <> 'Unknown')
),
diagnosis_dim AS (
    SELECT 0 AS diagnosis_key, 'Unknown' AS code, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER), code, description
    FROM (SELECT code, min(description) AS description FROM conditions
          WHERE code IS NOT NULL AND code <> 'Unknown' GROUP BY code)
),
medication_dim AS (
    SELECT 0 AS medication_key, 'Unknown' AS code, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER), code, description
    FROM (SELECT code, min(description) AS description FROM medications
          WHERE code IS NOT NULL AND code <> 'Unknown' GROUP BY code)
),
procedure_dim AS (
    SELECT 0 AS procedure_key, 'Unknown' AS code, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER), code, description
    FROM (SELECT code, min(description) AS description FROM procedures
          WHERE code IS NOT NULL AND code <> 'Unknown' GROUP BY code)
),
encounter_code_dim AS (
    SELECT 0 AS encounter_code_key, 'Unknown' AS code, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER), code, description
    FROM (SELECT code, min(description) AS description FROM encounters
          WHERE encounterclass IS NOT NULL AND code IS NOT NULL AND code <> 'Unknown' GROUP BY code)
),
reason_code_dim AS (
    SELECT 0 AS reason_code_key, 'Unknown' AS code, 'Unknown' AS description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER), code, description
    FROM (SELECT reasoncode AS code, min(reasondescription) AS description FROM encounters
          WHERE reasoncode IS NOT NULL AND reasoncode <> 'Unknown' GROUP BY reasoncode)
),
organization_dim AS (SELECT 0 AS organization_key, 'Unknown' AS description),
provider_dim AS (SELECT 0 AS provider_key, 'Unknown' AS description),
payer_dim AS (SELECT 0 AS payer_key, 'Unknown' AS description),
patient_versions AS (
    SELECT DISTINCT id, birthdate, gender, race, ethnicity FROM patients
),
patient_conflicts AS (
    SELECT id, count(*) AS versions FROM patient_versions GROUP BY id HAVING count(*) >= 2
),
encounter_versions AS (
    SELECT DISTINCT id, patient, start, stop, organization, provider, payer, encounterclass, code,
           reasoncode, base_encounter_cost, total_claim_cost, payer_coverage
    FROM encounters
),
encounter_conflicts AS (
    SELECT id, count(*) AS versions FROM encounter_versions GROUP BY id HAVING count(*) >= 2
),
patient_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY v.id) AS BIGINT) AS patient_key,
           v.id AS patient_id, v.birthdate,
           COALESCE(g.gender_key, 0) AS gender_key,
           COALESCE(r.race_key, 0) AS race_key,
           COALESCE(e.ethnicity_key, 0) AS ethnicity_key
    FROM patient_versions v
    LEFT JOIN gender_dim g ON v.gender = g.description
    LEFT JOIN race_dim r ON v.race = r.description
    LEFT JOIN ethnicity_dim e ON v.ethnicity = e.description
    WHERE v.id NOT IN (SELECT id FROM patient_conflicts)
),
encounter_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY v.id) AS BIGINT) AS encounter_key,
           v.id AS encounter_id, p.patient_key,
           CAST(timezone('UTC', v.start) AS DATE) AS start_date,
           CAST(timezone('UTC', v.stop) AS DATE) AS end_date,
           0 AS organization_key, 0 AS provider_key, 0 AS payer_key,
           COALESCE(c.encounter_class_key, 0) AS encounter_class_key,
           COALESCE(ec.encounter_code_key, 0) AS encounter_code_key,
           COALESCE(rc.reason_code_key, 0) AS reason_code_key,
           CAST(v.base_encounter_cost AS FLOAT) AS base_encounter_cost,
           CAST(v.total_claim_cost AS FLOAT) AS total_claim_cost,
           CAST(v.payer_coverage AS FLOAT) AS payer_coverage
    FROM encounter_versions v
    JOIN patient_dim p ON v.patient = p.patient_id
    LEFT JOIN encounter_class_dim c ON v.encounterclass = c.description
    LEFT JOIN encounter_code_dim ec ON v.code = ec.code
    LEFT JOIN reason_code_dim rc ON v.reasoncode = rc.code
    WHERE v.id NOT IN (SELECT id FROM encounter_conflicts)
),
diagnosis_fact AS (
    SELECT CAST(row_number() OVER (ORDER BY x.encounter, x.code, x.patient, x.start, x.stop NULLS LAST) AS BIGINT)
               AS diagnosis_fact_key,
           p.patient_key, e.encounter_key, d.diagnosis_key,
           CAST(x.start AS DATE) AS diagnosis_start_date, CAST(x.stop AS DATE) AS diagnosis_end_date
    FROM (SELECT DISTINCT encounter, patient, code, start, stop FROM conditions WHERE code IS NOT NULL) x
    JOIN patient_dim p ON x.patient = p.patient_id
    JOIN encounter_dim e ON x.encounter = e.encounter_id
    JOIN diagnosis_dim d ON x.code = d.code
),
medication_fact AS (
    SELECT CAST(row_number() OVER (ORDER BY x.encounter, x.code, x.patient, x.start, x.stop NULLS LAST) AS BIGINT)
               AS medication_fact_key,
           p.patient_key, e.encounter_key, d.medication_key,
           CAST(timezone('UTC', x.start) AS DATE) AS medication_start_date,
           CAST(timezone('UTC', x.stop) AS DATE) AS medication_end_date
    FROM (SELECT DISTINCT encounter, patient, code, start, stop FROM medications WHERE code IS NOT NULL) x
    JOIN patient_dim p ON x.patient = p.patient_id
    JOIN encounter_dim e ON x.encounter = e.encounter_id
    JOIN medication_dim d ON x.code = d.code
),
procedure_fact AS (
    SELECT CAST(row_number() OVER (ORDER BY x.encounter, x.code, x.patient, x.start, x.stop NULLS LAST) AS BIGINT)
               AS procedure_fact_key,
           p.patient_key, e.encounter_key, d.procedure_key,
           CAST(timezone('UTC', x.start) AS DATE) AS procedure_start_date,
           CAST(timezone('UTC', x.stop) AS DATE) AS procedure_end_date
    FROM (SELECT DISTINCT encounter, patient, code, start, stop FROM procedures WHERE code IS NOT NULL) x
    JOIN patient_dim p ON x.patient = p.patient_id
    JOIN encounter_dim e ON x.encounter = e.encounter_id
    JOIN procedure_dim d ON x.code = d.code
),
readmission_label AS (
    SELECT e1.encounter_key,
           EXISTS (SELECT 1 FROM encounter_dim e2
                   WHERE e2.patient_key = e1.patient_key AND e2.encounter_key <> e1.encounter_key
                     AND e2.start_date > e1.end_date AND e2.start_date <= e1.end_date + 30) AS readmitted
    FROM encounter_dim e1
),
diagnosis_features AS (
    SELECT f.encounter_key,
           bool_or(d.code = 'E11') AS has_diabetes,
           bool_or(d.code = 'I10') AS has_hypertension,
           bool_or(starts_with(d.code, 'J44')) AS has_copd,
           bool_or(starts_with(d.code, 'J45')) AS has_asthma,
           bool_or(starts_with(d.code, 'I50')) AS has_heart_failure,
           bool_or(starts_with(d.code, 'M19')) AS has_arthritis,
           bool_or(starts_with(d.code, 'F32')) AS has_depression,
           bool_or(starts_with(d.code, 'N18')) AS has_kidney_disease,
           bool_or(starts_with(d.code, 'C')) AS has_cancer,
           bool_or(starts_with(d.code, 'G30')) AS has_alzheimers,
           CAST(count(DISTINCT f.diagnosis_key) AS INTEGER) AS chronic_dx_count
    FROM diagnosis_fact f JOIN diagnosis_dim d ON f.diagnosis_key = d.diagnosis_key
    GROUP BY f.encounter_key
),
medication_features AS (
    SELECT f.encounter_key,
           CAST(count(DISTINCT f.medication_key) AS INTEGER) AS num_meds,
           bool_or(contains(lower(d.description), 'anticoagulant')) AS has_anticoagulant,
           bool_or(contains(lower(d.description), 'antibiotic')) AS has_antibiotic,
           bool_or(contains(lower(d.description), 'steroid')) AS has_steroid
    FROM medication_fact f JOIN medication_dim d ON f.medication_key = d.medication_key
    GROUP BY f.encounter_key
),
procedure_features AS (
    SELECT f.encounter_key,
           CAST(count(DISTINCT f.procedure_key) AS INTEGER) AS num_procedures,
           bool_or(contains(lower(d.description), 'surgery')) AS had_surgery,
           bool_or(contains(lower(d.description), 'biopsy')) AS had_biopsy
    FROM procedure_fact f JOIN procedure_dim d ON f.procedure_key = d.procedure_key
    GROUP BY f.encounter_key
),
age_at_encounter AS (
    SELECT e.encounter_key,
           CAST(year(e.start_date) - year(p.birthdate)
                - CASE WHEN month(e.start_date) < month(p.birthdate)
                            OR (month(e.start_date) = month(p.birthdate) AND day(e.start_date) < day(p.birthdate))
                       THEN 1 ELSE 0 END AS INTEGER) AS age_at_encounter
    FROM encounter_dim e LEFT JOIN patient_dim p ON e.patient_key = p.patient_key
),
encounter_fact AS (
    SELECT e.encounter_key, e.patient_key, e.start_date AS encounter_start, e.end_date AS encounter_end,
           a.age_at_encounter, p.gender_key, p.race_key, p.ethnicity_key,
           COALESCE(dx.has_diabetes, false) AS has_diabetes,
           COALESCE(dx.has_hypertension, false) AS has_hypertension,
           COALESCE(dx.has_copd, false) AS has_copd,
           COALESCE(dx.has_asthma, false) AS has_asthma,
           COALESCE(dx.has_heart_failure, false) AS has_heart_failure,
           COALESCE(dx.has_arthritis, false) AS has_arthritis,
           COALESCE(dx.has_depression, false) AS has_depression,
           COALESCE(dx.has_kidney_disease, false) AS has_kidney_disease,
           COALESCE(dx.has_cancer, false) AS has_cancer,
           COALESCE(dx.has_alzheimers, false) AS has_alzheimers,
           COALESCE(dx.chronic_dx_count, 0) AS chronic_dx_count,
           COALESCE(m.num_meds, 0) AS num_meds,
           COALESCE(m.has_anticoagulant, false) AS has_anticoagulant,
           COALESCE(m.has_antibiotic, false) AS has_antibiotic,
           COALESCE(m.has_steroid, false) AS has_steroid,
           COALESCE(pr.num_procedures, 0) AS num_procedures,
           COALESCE(pr.had_surgery, false) AS had_surgery,
           COALESCE(pr.had_biopsy, false) AS had_biopsy,
           COALESCE(l.readmitted, false) AS readmitted
    FROM encounter_dim e
    JOIN patient_dim p ON e.patient_key = p.patient_key
    JOIN age_at_encounter a ON e.encounter_key = a.encounter_key
    LEFT JOIN diagnosis_features dx ON e.encounter_key = dx.encounter_key
    LEFT JOIN medication_features m ON e.encounter_key = m.encounter_key
    LEFT JOIN procedure_features pr ON e.encounter_key = pr.encounter_key
    LEFT JOIN readmission_label l ON e.encounter_key = l.encounter_key
)
