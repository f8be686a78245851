SELECT encounter_key, column_name, value FROM (
    SELECT encounter_key, 'age_at_encounter' AS column_name, CAST(age_at_encounter AS BIGINT) AS value, 0 AS lo, 120 AS hi FROM encounter_fact
    UNION ALL SELECT encounter_key, 'num_meds', num_meds, 0, 100 FROM encounter_fact
    UNION ALL SELECT encounter_key, 'num_procedures', num_procedures, 0, 50 FROM encounter_fact
    UNION ALL SELECT encounter_key, 'chronic_dx_count', chronic_dx_count, 0, 65535 FROM encounter_fact
    UNION ALL SELECT encounter_key, 'gender_key', gender_key, 0, 255 FROM encounter_fact
    UNION ALL SELECT encounter_key, 'race_key', race_key, 0, 255 FROM encounter_fact
    UNION ALL SELECT encounter_key, 'ethnicity_key', ethnicity_key, 0, 255 FROM encounter_fact
) WHERE value IS NOT NULL AND (value < lo OR value > hi)
