WITH bodies AS (
    SELECT request_id, received_at, body,
           CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                THEN body END AS j
    FROM score_requests
), extracted AS (
    SELECT request_id, received_at, body, j IS NOT NULL AS is_object,
           json_type(j, '$.age') AS t_age, json_extract_string(j, '$.age') AS s_age,
           json_type(j, '$.gender') AS t_gender, json_extract_string(j, '$.gender') AS s_gender,
           json_type(j, '$.race') AS t_race, json_extract_string(j, '$.race') AS s_race,
           json_type(j, '$.ethnicity') AS t_ethnicity, json_extract_string(j, '$.ethnicity') AS s_ethnicity,
           json_type(j, '$.has_diabetes') AS t_has_diabetes, json_extract_string(j, '$.has_diabetes') AS s_has_diabetes,
           json_type(j, '$.has_hypertension') AS t_has_hypertension, json_extract_string(j, '$.has_hypertension') AS s_has_hypertension,
           json_type(j, '$.has_copd') AS t_has_copd, json_extract_string(j, '$.has_copd') AS s_has_copd,
           json_type(j, '$.has_asthma') AS t_has_asthma, json_extract_string(j, '$.has_asthma') AS s_has_asthma,
           json_type(j, '$.has_heart_failure') AS t_has_heart_failure, json_extract_string(j, '$.has_heart_failure') AS s_has_heart_failure,
           json_type(j, '$.has_arthritis') AS t_has_arthritis, json_extract_string(j, '$.has_arthritis') AS s_has_arthritis,
           json_type(j, '$.has_depression') AS t_has_depression, json_extract_string(j, '$.has_depression') AS s_has_depression,
           json_type(j, '$.has_kidney_disease') AS t_has_kidney_disease, json_extract_string(j, '$.has_kidney_disease') AS s_has_kidney_disease,
           json_type(j, '$.has_cancer') AS t_has_cancer, json_extract_string(j, '$.has_cancer') AS s_has_cancer,
           json_type(j, '$.has_alzheimers') AS t_has_alzheimers, json_extract_string(j, '$.has_alzheimers') AS s_has_alzheimers,
           json_type(j, '$.chronic_dx_count') AS t_chronic_dx_count, json_extract_string(j, '$.chronic_dx_count') AS s_chronic_dx_count,
           json_type(j, '$.num_meds') AS t_num_meds, json_extract_string(j, '$.num_meds') AS s_num_meds,
           json_type(j, '$.has_anticoagulant') AS t_has_anticoagulant, json_extract_string(j, '$.has_anticoagulant') AS s_has_anticoagulant,
           json_type(j, '$.has_antibiotic') AS t_has_antibiotic, json_extract_string(j, '$.has_antibiotic') AS s_has_antibiotic,
           json_type(j, '$.has_steroid') AS t_has_steroid, json_extract_string(j, '$.has_steroid') AS s_has_steroid,
           json_type(j, '$.num_procedures') AS t_num_procedures, json_extract_string(j, '$.num_procedures') AS s_num_procedures,
           json_type(j, '$.had_surgery') AS t_had_surgery, json_extract_string(j, '$.had_surgery') AS s_had_surgery,
           json_type(j, '$.had_biopsy') AS t_had_biopsy, json_extract_string(j, '$.had_biopsy') AS s_had_biopsy
    FROM bodies
), typed AS (
    SELECT request_id, received_at, body, is_object,
           CASE WHEN (CASE WHEN t_age IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_age AS HUGEINT) WHEN t_age = 'DOUBLE' AND TRY_CAST(s_age AS DOUBLE) = floor(TRY_CAST(s_age AS DOUBLE)) AND TRY_CAST(s_age AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_age AS DOUBLE) AS HUGEINT) WHEN t_age = 'BOOLEAN' THEN CASE WHEN s_age = 'true' THEN 1 ELSE 0 END WHEN t_age = 'VARCHAR' AND regexp_extract(s_age, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_age, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN t_age IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_age AS HUGEINT) WHEN t_age = 'DOUBLE' AND TRY_CAST(s_age AS DOUBLE) = floor(TRY_CAST(s_age AS DOUBLE)) AND TRY_CAST(s_age AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_age AS DOUBLE) AS HUGEINT) WHEN t_age = 'BOOLEAN' THEN CASE WHEN s_age = 'true' THEN 1 ELSE 0 END WHEN t_age = 'VARCHAR' AND regexp_extract(s_age, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_age, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) AS INTEGER) END AS v_age,
           (t_age IS NOT NULL AND t_age <> 'NULL') AS p_age,
           CASE WHEN t_gender = 'VARCHAR' THEN s_gender END AS v_gender,
           (t_gender IS NOT NULL AND t_gender <> 'NULL') AS p_gender,
           CASE WHEN t_race = 'VARCHAR' THEN s_race END AS v_race,
           (t_race IS NOT NULL AND t_race <> 'NULL') AS p_race,
           CASE WHEN t_ethnicity = 'VARCHAR' THEN s_ethnicity END AS v_ethnicity,
           (t_ethnicity IS NOT NULL AND t_ethnicity <> 'NULL') AS p_ethnicity,
           CASE WHEN t_has_diabetes = 'BOOLEAN' THEN s_has_diabetes = 'true' WHEN t_has_diabetes IN ('BIGINT', 'UBIGINT') AND s_has_diabetes IN ('0', '1') THEN s_has_diabetes = '1' WHEN t_has_diabetes = 'VARCHAR' AND lower(s_has_diabetes) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_diabetes = 'VARCHAR' AND lower(s_has_diabetes) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_diabetes,
           (t_has_diabetes IS NOT NULL AND t_has_diabetes <> 'NULL') AS p_has_diabetes,
           CASE WHEN t_has_hypertension = 'BOOLEAN' THEN s_has_hypertension = 'true' WHEN t_has_hypertension IN ('BIGINT', 'UBIGINT') AND s_has_hypertension IN ('0', '1') THEN s_has_hypertension = '1' WHEN t_has_hypertension = 'VARCHAR' AND lower(s_has_hypertension) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_hypertension = 'VARCHAR' AND lower(s_has_hypertension) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_hypertension,
           (t_has_hypertension IS NOT NULL AND t_has_hypertension <> 'NULL') AS p_has_hypertension,
           CASE WHEN t_has_copd = 'BOOLEAN' THEN s_has_copd = 'true' WHEN t_has_copd IN ('BIGINT', 'UBIGINT') AND s_has_copd IN ('0', '1') THEN s_has_copd = '1' WHEN t_has_copd = 'VARCHAR' AND lower(s_has_copd) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_copd = 'VARCHAR' AND lower(s_has_copd) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_copd,
           (t_has_copd IS NOT NULL AND t_has_copd <> 'NULL') AS p_has_copd,
           CASE WHEN t_has_asthma = 'BOOLEAN' THEN s_has_asthma = 'true' WHEN t_has_asthma IN ('BIGINT', 'UBIGINT') AND s_has_asthma IN ('0', '1') THEN s_has_asthma = '1' WHEN t_has_asthma = 'VARCHAR' AND lower(s_has_asthma) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_asthma = 'VARCHAR' AND lower(s_has_asthma) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_asthma,
           (t_has_asthma IS NOT NULL AND t_has_asthma <> 'NULL') AS p_has_asthma,
           CASE WHEN t_has_heart_failure = 'BOOLEAN' THEN s_has_heart_failure = 'true' WHEN t_has_heart_failure IN ('BIGINT', 'UBIGINT') AND s_has_heart_failure IN ('0', '1') THEN s_has_heart_failure = '1' WHEN t_has_heart_failure = 'VARCHAR' AND lower(s_has_heart_failure) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_heart_failure = 'VARCHAR' AND lower(s_has_heart_failure) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_heart_failure,
           (t_has_heart_failure IS NOT NULL AND t_has_heart_failure <> 'NULL') AS p_has_heart_failure,
           CASE WHEN t_has_arthritis = 'BOOLEAN' THEN s_has_arthritis = 'true' WHEN t_has_arthritis IN ('BIGINT', 'UBIGINT') AND s_has_arthritis IN ('0', '1') THEN s_has_arthritis = '1' WHEN t_has_arthritis = 'VARCHAR' AND lower(s_has_arthritis) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_arthritis = 'VARCHAR' AND lower(s_has_arthritis) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_arthritis,
           (t_has_arthritis IS NOT NULL AND t_has_arthritis <> 'NULL') AS p_has_arthritis,
           CASE WHEN t_has_depression = 'BOOLEAN' THEN s_has_depression = 'true' WHEN t_has_depression IN ('BIGINT', 'UBIGINT') AND s_has_depression IN ('0', '1') THEN s_has_depression = '1' WHEN t_has_depression = 'VARCHAR' AND lower(s_has_depression) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_depression = 'VARCHAR' AND lower(s_has_depression) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_depression,
           (t_has_depression IS NOT NULL AND t_has_depression <> 'NULL') AS p_has_depression,
           CASE WHEN t_has_kidney_disease = 'BOOLEAN' THEN s_has_kidney_disease = 'true' WHEN t_has_kidney_disease IN ('BIGINT', 'UBIGINT') AND s_has_kidney_disease IN ('0', '1') THEN s_has_kidney_disease = '1' WHEN t_has_kidney_disease = 'VARCHAR' AND lower(s_has_kidney_disease) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_kidney_disease = 'VARCHAR' AND lower(s_has_kidney_disease) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_kidney_disease,
           (t_has_kidney_disease IS NOT NULL AND t_has_kidney_disease <> 'NULL') AS p_has_kidney_disease,
           CASE WHEN t_has_cancer = 'BOOLEAN' THEN s_has_cancer = 'true' WHEN t_has_cancer IN ('BIGINT', 'UBIGINT') AND s_has_cancer IN ('0', '1') THEN s_has_cancer = '1' WHEN t_has_cancer = 'VARCHAR' AND lower(s_has_cancer) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_cancer = 'VARCHAR' AND lower(s_has_cancer) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_cancer,
           (t_has_cancer IS NOT NULL AND t_has_cancer <> 'NULL') AS p_has_cancer,
           CASE WHEN t_has_alzheimers = 'BOOLEAN' THEN s_has_alzheimers = 'true' WHEN t_has_alzheimers IN ('BIGINT', 'UBIGINT') AND s_has_alzheimers IN ('0', '1') THEN s_has_alzheimers = '1' WHEN t_has_alzheimers = 'VARCHAR' AND lower(s_has_alzheimers) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_alzheimers = 'VARCHAR' AND lower(s_has_alzheimers) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_alzheimers,
           (t_has_alzheimers IS NOT NULL AND t_has_alzheimers <> 'NULL') AS p_has_alzheimers,
           CASE WHEN (CASE WHEN t_chronic_dx_count IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_chronic_dx_count AS HUGEINT) WHEN t_chronic_dx_count = 'DOUBLE' AND TRY_CAST(s_chronic_dx_count AS DOUBLE) = floor(TRY_CAST(s_chronic_dx_count AS DOUBLE)) AND TRY_CAST(s_chronic_dx_count AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_chronic_dx_count AS DOUBLE) AS HUGEINT) WHEN t_chronic_dx_count = 'BOOLEAN' THEN CASE WHEN s_chronic_dx_count = 'true' THEN 1 ELSE 0 END WHEN t_chronic_dx_count = 'VARCHAR' AND regexp_extract(s_chronic_dx_count, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_chronic_dx_count, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN t_chronic_dx_count IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_chronic_dx_count AS HUGEINT) WHEN t_chronic_dx_count = 'DOUBLE' AND TRY_CAST(s_chronic_dx_count AS DOUBLE) = floor(TRY_CAST(s_chronic_dx_count AS DOUBLE)) AND TRY_CAST(s_chronic_dx_count AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_chronic_dx_count AS DOUBLE) AS HUGEINT) WHEN t_chronic_dx_count = 'BOOLEAN' THEN CASE WHEN s_chronic_dx_count = 'true' THEN 1 ELSE 0 END WHEN t_chronic_dx_count = 'VARCHAR' AND regexp_extract(s_chronic_dx_count, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_chronic_dx_count, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) AS INTEGER) END AS v_chronic_dx_count,
           (t_chronic_dx_count IS NOT NULL AND t_chronic_dx_count <> 'NULL') AS p_chronic_dx_count,
           CASE WHEN (CASE WHEN t_num_meds IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_num_meds AS HUGEINT) WHEN t_num_meds = 'DOUBLE' AND TRY_CAST(s_num_meds AS DOUBLE) = floor(TRY_CAST(s_num_meds AS DOUBLE)) AND TRY_CAST(s_num_meds AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_num_meds AS DOUBLE) AS HUGEINT) WHEN t_num_meds = 'BOOLEAN' THEN CASE WHEN s_num_meds = 'true' THEN 1 ELSE 0 END WHEN t_num_meds = 'VARCHAR' AND regexp_extract(s_num_meds, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_num_meds, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN t_num_meds IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_num_meds AS HUGEINT) WHEN t_num_meds = 'DOUBLE' AND TRY_CAST(s_num_meds AS DOUBLE) = floor(TRY_CAST(s_num_meds AS DOUBLE)) AND TRY_CAST(s_num_meds AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_num_meds AS DOUBLE) AS HUGEINT) WHEN t_num_meds = 'BOOLEAN' THEN CASE WHEN s_num_meds = 'true' THEN 1 ELSE 0 END WHEN t_num_meds = 'VARCHAR' AND regexp_extract(s_num_meds, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_num_meds, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) AS INTEGER) END AS v_num_meds,
           (t_num_meds IS NOT NULL AND t_num_meds <> 'NULL') AS p_num_meds,
           CASE WHEN t_has_anticoagulant = 'BOOLEAN' THEN s_has_anticoagulant = 'true' WHEN t_has_anticoagulant IN ('BIGINT', 'UBIGINT') AND s_has_anticoagulant IN ('0', '1') THEN s_has_anticoagulant = '1' WHEN t_has_anticoagulant = 'VARCHAR' AND lower(s_has_anticoagulant) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_anticoagulant = 'VARCHAR' AND lower(s_has_anticoagulant) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_anticoagulant,
           (t_has_anticoagulant IS NOT NULL AND t_has_anticoagulant <> 'NULL') AS p_has_anticoagulant,
           CASE WHEN t_has_antibiotic = 'BOOLEAN' THEN s_has_antibiotic = 'true' WHEN t_has_antibiotic IN ('BIGINT', 'UBIGINT') AND s_has_antibiotic IN ('0', '1') THEN s_has_antibiotic = '1' WHEN t_has_antibiotic = 'VARCHAR' AND lower(s_has_antibiotic) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_antibiotic = 'VARCHAR' AND lower(s_has_antibiotic) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_antibiotic,
           (t_has_antibiotic IS NOT NULL AND t_has_antibiotic <> 'NULL') AS p_has_antibiotic,
           CASE WHEN t_has_steroid = 'BOOLEAN' THEN s_has_steroid = 'true' WHEN t_has_steroid IN ('BIGINT', 'UBIGINT') AND s_has_steroid IN ('0', '1') THEN s_has_steroid = '1' WHEN t_has_steroid = 'VARCHAR' AND lower(s_has_steroid) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_has_steroid = 'VARCHAR' AND lower(s_has_steroid) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_has_steroid,
           (t_has_steroid IS NOT NULL AND t_has_steroid <> 'NULL') AS p_has_steroid,
           CASE WHEN (CASE WHEN t_num_procedures IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_num_procedures AS HUGEINT) WHEN t_num_procedures = 'DOUBLE' AND TRY_CAST(s_num_procedures AS DOUBLE) = floor(TRY_CAST(s_num_procedures AS DOUBLE)) AND TRY_CAST(s_num_procedures AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_num_procedures AS DOUBLE) AS HUGEINT) WHEN t_num_procedures = 'BOOLEAN' THEN CASE WHEN s_num_procedures = 'true' THEN 1 ELSE 0 END WHEN t_num_procedures = 'VARCHAR' AND regexp_extract(s_num_procedures, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_num_procedures, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) BETWEEN -2147483648 AND 2147483647 THEN CAST((CASE WHEN t_num_procedures IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_num_procedures AS HUGEINT) WHEN t_num_procedures = 'DOUBLE' AND TRY_CAST(s_num_procedures AS DOUBLE) = floor(TRY_CAST(s_num_procedures AS DOUBLE)) AND TRY_CAST(s_num_procedures AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(TRY_CAST(s_num_procedures AS DOUBLE) AS HUGEINT) WHEN t_num_procedures = 'BOOLEAN' THEN CASE WHEN s_num_procedures = 'true' THEN 1 ELSE 0 END WHEN t_num_procedures = 'VARCHAR' AND regexp_extract(s_num_procedures, '^\s*([+-]?[0-9]+)\s*$', 1) <> '' THEN TRY_CAST(regexp_extract(s_num_procedures, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT) END) AS INTEGER) END AS v_num_procedures,
           (t_num_procedures IS NOT NULL AND t_num_procedures <> 'NULL') AS p_num_procedures,
           CASE WHEN t_had_surgery = 'BOOLEAN' THEN s_had_surgery = 'true' WHEN t_had_surgery IN ('BIGINT', 'UBIGINT') AND s_had_surgery IN ('0', '1') THEN s_had_surgery = '1' WHEN t_had_surgery = 'VARCHAR' AND lower(s_had_surgery) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_had_surgery = 'VARCHAR' AND lower(s_had_surgery) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_had_surgery,
           (t_had_surgery IS NOT NULL AND t_had_surgery <> 'NULL') AS p_had_surgery,
           CASE WHEN t_had_biopsy = 'BOOLEAN' THEN s_had_biopsy = 'true' WHEN t_had_biopsy IN ('BIGINT', 'UBIGINT') AND s_had_biopsy IN ('0', '1') THEN s_had_biopsy = '1' WHEN t_had_biopsy = 'VARCHAR' AND lower(s_had_biopsy) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN t_had_biopsy = 'VARCHAR' AND lower(s_had_biopsy) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS v_had_biopsy,
           (t_had_biopsy IS NOT NULL AND t_had_biopsy <> 'NULL') AS p_had_biopsy
    FROM extracted
), checked AS (
    SELECT *, CASE WHEN NOT is_object THEN ['body']
                   ELSE list_sort(list_filter([CASE WHEN p_age AND v_age IS NULL THEN 'age' END, CASE WHEN p_gender AND v_gender IS NULL THEN 'gender' END, CASE WHEN p_race AND v_race IS NULL THEN 'race' END, CASE WHEN p_ethnicity AND v_ethnicity IS NULL THEN 'ethnicity' END, CASE WHEN p_has_diabetes AND v_has_diabetes IS NULL THEN 'has_diabetes' END, CASE WHEN p_has_hypertension AND v_has_hypertension IS NULL THEN 'has_hypertension' END, CASE WHEN p_has_copd AND v_has_copd IS NULL THEN 'has_copd' END, CASE WHEN p_has_asthma AND v_has_asthma IS NULL THEN 'has_asthma' END, CASE WHEN p_has_heart_failure AND v_has_heart_failure IS NULL THEN 'has_heart_failure' END, CASE WHEN p_has_arthritis AND v_has_arthritis IS NULL THEN 'has_arthritis' END, CASE WHEN p_has_depression AND v_has_depression IS NULL THEN 'has_depression' END, CASE WHEN p_has_kidney_disease AND v_has_kidney_disease IS NULL THEN 'has_kidney_disease' END, CASE WHEN p_has_cancer AND v_has_cancer IS NULL THEN 'has_cancer' END, CASE WHEN p_has_alzheimers AND v_has_alzheimers IS NULL THEN 'has_alzheimers' END, CASE WHEN p_chronic_dx_count AND v_chronic_dx_count IS NULL THEN 'chronic_dx_count' END, CASE WHEN p_num_meds AND v_num_meds IS NULL THEN 'num_meds' END, CASE WHEN p_has_anticoagulant AND v_has_anticoagulant IS NULL THEN 'has_anticoagulant' END, CASE WHEN p_has_antibiotic AND v_has_antibiotic IS NULL THEN 'has_antibiotic' END, CASE WHEN p_has_steroid AND v_has_steroid IS NULL THEN 'has_steroid' END, CASE WHEN p_num_procedures AND v_num_procedures IS NULL THEN 'num_procedures' END, CASE WHEN p_had_surgery AND v_had_surgery IS NULL THEN 'had_surgery' END, CASE WHEN p_had_biopsy AND v_had_biopsy IS NULL THEN 'had_biopsy' END], lambda x: x IS NOT NULL)) END AS errors
    FROM typed
), accepted AS (
    SELECT request_id, received_at, v_age AS age, v_gender AS gender, v_race AS race, v_ethnicity AS ethnicity, v_has_diabetes AS has_diabetes, v_has_hypertension AS has_hypertension, v_has_copd AS has_copd, v_has_asthma AS has_asthma, v_has_heart_failure AS has_heart_failure, v_has_arthritis AS has_arthritis, v_has_depression AS has_depression, v_has_kidney_disease AS has_kidney_disease, v_has_cancer AS has_cancer, v_has_alzheimers AS has_alzheimers, v_chronic_dx_count AS chronic_dx_count, v_num_meds AS num_meds, v_has_anticoagulant AS has_anticoagulant, v_has_antibiotic AS has_antibiotic, v_has_steroid AS has_steroid, v_num_procedures AS num_procedures, v_had_surgery AS had_surgery, v_had_biopsy AS had_biopsy
    FROM checked WHERE len(errors) = 0
), mapping AS (
    SELECT dimension, label, CAST(max(key) AS INTEGER) AS key FROM (
        SELECT 'gender' AS dimension, lower(description) AS label, gender_key AS key FROM gender_dim
        UNION ALL SELECT 'race', lower(description), race_key FROM race_dim
        UNION ALL SELECT 'ethnicity', lower(description), ethnicity_key FROM ethnicity_dim)
    GROUP BY dimension, label
), encoded AS (
    SELECT a.*,
           COALESCE((SELECT key FROM mapping m WHERE m.dimension = 'gender' AND m.label = lower(a.gender)), 0) AS gender_key,
           COALESCE((SELECT key FROM mapping m WHERE m.dimension = 'race' AND m.label = lower(a.race)), 0) AS race_key,
           COALESCE((SELECT key FROM mapping m WHERE m.dimension = 'ethnicity' AND m.label = lower(a.ethnicity)), 0) AS ethnicity_key
    FROM accepted a
)
SELECT request_id, gender_key, race_key, ethnicity_key FROM encoded
