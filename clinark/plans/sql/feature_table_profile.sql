WITH train AS (SELECT * FROM encounter_fact WHERE encounter_start < DATE '2018-01-01')
SELECT 'age_at_encounter' AS feature, 0 AS position, count(CAST(age_at_encounter AS DOUBLE)) AS non_null, count_if(CAST(age_at_encounter AS DOUBLE) IS NULL) AS nulls, avg(CAST(age_at_encounter AS DOUBLE)) AS mean, min(CAST(age_at_encounter AS DOUBLE)) AS min_value, max(CAST(age_at_encounter AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'gender_key' AS feature, 1 AS position, count(CAST(gender_key AS DOUBLE)) AS non_null, count_if(CAST(gender_key AS DOUBLE) IS NULL) AS nulls, avg(CAST(gender_key AS DOUBLE)) AS mean, min(CAST(gender_key AS DOUBLE)) AS min_value, max(CAST(gender_key AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'race_key' AS feature, 2 AS position, count(CAST(race_key AS DOUBLE)) AS non_null, count_if(CAST(race_key AS DOUBLE) IS NULL) AS nulls, avg(CAST(race_key AS DOUBLE)) AS mean, min(CAST(race_key AS DOUBLE)) AS min_value, max(CAST(race_key AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'ethnicity_key' AS feature, 3 AS position, count(CAST(ethnicity_key AS DOUBLE)) AS non_null, count_if(CAST(ethnicity_key AS DOUBLE) IS NULL) AS nulls, avg(CAST(ethnicity_key AS DOUBLE)) AS mean, min(CAST(ethnicity_key AS DOUBLE)) AS min_value, max(CAST(ethnicity_key AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_diabetes' AS feature, 4 AS position, count(CAST(CAST(has_diabetes AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_diabetes AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_diabetes AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_diabetes AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_diabetes AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_hypertension' AS feature, 5 AS position, count(CAST(CAST(has_hypertension AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_hypertension AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_hypertension AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_hypertension AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_hypertension AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_copd' AS feature, 6 AS position, count(CAST(CAST(has_copd AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_copd AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_copd AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_copd AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_copd AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_asthma' AS feature, 7 AS position, count(CAST(CAST(has_asthma AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_asthma AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_asthma AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_asthma AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_asthma AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_heart_failure' AS feature, 8 AS position, count(CAST(CAST(has_heart_failure AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_heart_failure AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_heart_failure AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_heart_failure AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_heart_failure AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_arthritis' AS feature, 9 AS position, count(CAST(CAST(has_arthritis AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_arthritis AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_arthritis AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_arthritis AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_arthritis AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_depression' AS feature, 10 AS position, count(CAST(CAST(has_depression AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_depression AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_depression AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_depression AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_depression AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_kidney_disease' AS feature, 11 AS position, count(CAST(CAST(has_kidney_disease AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_kidney_disease AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_kidney_disease AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_kidney_disease AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_kidney_disease AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_cancer' AS feature, 12 AS position, count(CAST(CAST(has_cancer AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_cancer AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_cancer AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_cancer AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_cancer AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_alzheimers' AS feature, 13 AS position, count(CAST(CAST(has_alzheimers AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_alzheimers AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_alzheimers AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_alzheimers AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_alzheimers AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'chronic_dx_count' AS feature, 14 AS position, count(CAST(chronic_dx_count AS DOUBLE)) AS non_null, count_if(CAST(chronic_dx_count AS DOUBLE) IS NULL) AS nulls, avg(CAST(chronic_dx_count AS DOUBLE)) AS mean, min(CAST(chronic_dx_count AS DOUBLE)) AS min_value, max(CAST(chronic_dx_count AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'num_meds' AS feature, 15 AS position, count(CAST(num_meds AS DOUBLE)) AS non_null, count_if(CAST(num_meds AS DOUBLE) IS NULL) AS nulls, avg(CAST(num_meds AS DOUBLE)) AS mean, min(CAST(num_meds AS DOUBLE)) AS min_value, max(CAST(num_meds AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_anticoagulant' AS feature, 16 AS position, count(CAST(CAST(has_anticoagulant AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_anticoagulant AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_anticoagulant AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_anticoagulant AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_anticoagulant AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_antibiotic' AS feature, 17 AS position, count(CAST(CAST(has_antibiotic AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_antibiotic AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_antibiotic AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_antibiotic AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_antibiotic AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'has_steroid' AS feature, 18 AS position, count(CAST(CAST(has_steroid AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(has_steroid AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(has_steroid AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(has_steroid AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(has_steroid AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'num_procedures' AS feature, 19 AS position, count(CAST(num_procedures AS DOUBLE)) AS non_null, count_if(CAST(num_procedures AS DOUBLE) IS NULL) AS nulls, avg(CAST(num_procedures AS DOUBLE)) AS mean, min(CAST(num_procedures AS DOUBLE)) AS min_value, max(CAST(num_procedures AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'had_surgery' AS feature, 20 AS position, count(CAST(CAST(had_surgery AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(had_surgery AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(had_surgery AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(had_surgery AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(had_surgery AS INTEGER) AS DOUBLE)) AS max_value FROM train
UNION ALL SELECT 'had_biopsy' AS feature, 21 AS position, count(CAST(CAST(had_biopsy AS INTEGER) AS DOUBLE)) AS non_null, count_if(CAST(CAST(had_biopsy AS INTEGER) AS DOUBLE) IS NULL) AS nulls, avg(CAST(CAST(had_biopsy AS INTEGER) AS DOUBLE)) AS mean, min(CAST(CAST(had_biopsy AS INTEGER) AS DOUBLE)) AS min_value, max(CAST(CAST(had_biopsy AS INTEGER) AS DOUBLE)) AS max_value FROM train
