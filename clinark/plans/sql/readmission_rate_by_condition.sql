WITH flags AS (
    SELECT 'has_diabetes' AS condition, has_diabetes AS flag, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_hypertension', has_hypertension, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_copd', has_copd, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_asthma', has_asthma, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_heart_failure', has_heart_failure, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_arthritis', has_arthritis, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_depression', has_depression, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_kidney_disease', has_kidney_disease, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_cancer', has_cancer, readmitted FROM encounter_fact
    UNION ALL SELECT 'has_alzheimers', has_alzheimers, readmitted FROM encounter_fact
    UNION ALL SELECT 'all', true, readmitted FROM encounter_fact
)
SELECT condition, count_if(flag) AS encounters, count_if(flag AND readmitted) AS readmissions,
       CASE WHEN count_if(flag) > 0 THEN CAST(count_if(flag AND readmitted) AS DOUBLE) / count_if(flag) END
           AS readmission_rate
FROM flags GROUP BY condition
