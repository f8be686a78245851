SELECT encounter_key,
       [COALESCE(CAST(age_at_encounter AS DOUBLE), 0), gender_key, race_key, ethnicity_key,
        CAST(has_diabetes AS DOUBLE), CAST(has_hypertension AS DOUBLE), CAST(has_copd AS DOUBLE),
        CAST(has_asthma AS DOUBLE), CAST(has_heart_failure AS DOUBLE), CAST(has_arthritis AS DOUBLE),
        CAST(has_depression AS DOUBLE), CAST(has_kidney_disease AS DOUBLE), CAST(has_cancer AS DOUBLE),
        CAST(has_alzheimers AS DOUBLE), chronic_dx_count, num_meds, CAST(has_anticoagulant AS DOUBLE),
        CAST(has_antibiotic AS DOUBLE), CAST(has_steroid AS DOUBLE), num_procedures,
        CAST(had_surgery AS DOUBLE), CAST(had_biopsy AS DOUBLE)]::DOUBLE[] AS features,
       CASE WHEN readmitted THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM encounter_fact
