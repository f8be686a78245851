WITH v AS (
    SELECT encounter_key, encounter_start, [COALESCE(CAST(age_at_encounter AS DOUBLE), 0), COALESCE(CAST(gender_key AS DOUBLE), 0), COALESCE(CAST(race_key AS DOUBLE), 0), COALESCE(CAST(ethnicity_key AS DOUBLE), 0), CAST(has_diabetes AS DOUBLE), CAST(has_hypertension AS DOUBLE), CAST(has_copd AS DOUBLE), CAST(has_asthma AS DOUBLE), CAST(has_heart_failure AS DOUBLE), CAST(has_arthritis AS DOUBLE), CAST(has_depression AS DOUBLE), CAST(has_kidney_disease AS DOUBLE), CAST(has_cancer AS DOUBLE), CAST(has_alzheimers AS DOUBLE), COALESCE(CAST(chronic_dx_count AS DOUBLE), 0), COALESCE(CAST(num_meds AS DOUBLE), 0), CAST(has_anticoagulant AS DOUBLE), CAST(has_antibiotic AS DOUBLE), CAST(has_steroid AS DOUBLE), COALESCE(CAST(num_procedures AS DOUBLE), 0), CAST(had_surgery AS DOUBLE), CAST(had_biopsy AS DOUBLE)] AS x FROM encounter_fact WHERE encounter_start IS NOT NULL
), long AS (
    SELECT encounter_key, encounter_start, generate_subscripts(x, 1) AS j, unnest(x) AS value FROM v
), means AS (
    SELECT j, avg(value) AS m FROM long WHERE encounter_start < DATE '2018-01-01' GROUP BY j
), names AS (
    SELECT * FROM (VALUES
        (1, 'age_at_encounter'),
        (2, 'gender_key'),
        (3, 'race_key'),
        (4, 'ethnicity_key'),
        (5, 'has_diabetes'),
        (6, 'has_hypertension'),
        (7, 'has_copd'),
        (8, 'has_asthma'),
        (9, 'has_heart_failure'),
        (10, 'has_arthritis'),
        (11, 'has_depression'),
        (12, 'has_kidney_disease'),
        (13, 'has_cancer'),
        (14, 'has_alzheimers'),
        (15, 'chronic_dx_count'),
        (16, 'num_meds'),
        (17, 'has_anticoagulant'),
        (18, 'has_antibiotic'),
        (19, 'has_steroid'),
        (20, 'num_procedures'),
        (21, 'had_surgery'),
        (22, 'had_biopsy')) AS t(j, feature)
), attributions AS (
    SELECT l.encounter_key, n.feature, l.value, (0.01 * l.j) * (l.value - m.m) AS contribution
    FROM long l JOIN means m ON l.j = m.j JOIN names n ON l.j = n.j
    WHERE l.encounter_start >= DATE '2018-01-01'
)
SELECT encounter_key, feature, value, CAST(contribution AS DOUBLE) AS contribution FROM attributions
