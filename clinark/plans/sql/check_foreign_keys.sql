SELECT 'patient_dim' AS table_name, 'gender_key' AS column_name, CAST(gender_key AS BIGINT) AS value, count(*) AS count FROM patient_dim WHERE gender_key IS NOT NULL AND gender_key NOT IN (SELECT gender_key FROM gender_dim) GROUP BY gender_key
UNION ALL SELECT 'patient_dim' AS table_name, 'race_key' AS column_name, CAST(race_key AS BIGINT) AS value, count(*) AS count FROM patient_dim WHERE race_key IS NOT NULL AND race_key NOT IN (SELECT race_key FROM race_dim) GROUP BY race_key
UNION ALL SELECT 'patient_dim' AS table_name, 'ethnicity_key' AS column_name, CAST(ethnicity_key AS BIGINT) AS value, count(*) AS count FROM patient_dim WHERE ethnicity_key IS NOT NULL AND ethnicity_key NOT IN (SELECT ethnicity_key FROM ethnicity_dim) GROUP BY ethnicity_key
UNION ALL SELECT 'encounter_dim' AS table_name, 'patient_key' AS column_name, CAST(patient_key AS BIGINT) AS value, count(*) AS count FROM encounter_dim WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM patient_dim) GROUP BY patient_key
UNION ALL SELECT 'encounter_dim' AS table_name, 'organization_key' AS column_name, CAST(organization_key AS BIGINT) AS value, count(*) AS count FROM encounter_dim WHERE organization_key IS NOT NULL AND organization_key NOT IN (SELECT organization_key FROM organization_dim) GROUP BY organization_key
UNION ALL SELECT 'encounter_dim' AS table_name, 'provider_key' AS column_name, CAST(provider_key AS BIGINT) AS value, count(*) AS count FROM encounter_dim WHERE provider_key IS NOT NULL AND provider_key NOT IN (SELECT provider_key FROM provider_dim) GROUP BY provider_key
UNION ALL SELECT 'encounter_dim' AS table_name, 'payer_key' AS column_name, CAST(payer_key AS BIGINT) AS value, count(*) AS count FROM encounter_dim WHERE payer_key IS NOT NULL AND payer_key NOT IN (SELECT payer_key FROM payer_dim) GROUP BY payer_key
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_class_key' AS column_name, CAST(encounter_class_key AS BIGINT) AS value, count(*) AS count FROM encounter_dim WHERE encounter_class_key IS NOT NULL AND encounter_class_key NOT IN (SELECT encounter_class_key FROM encounter_class_dim) GROUP BY encounter_class_key
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_code_key' AS column_name, CAST(encounter_code_key AS BIGINT) AS value, count(*) AS count FROM encounter_dim WHERE encounter_code_key IS NOT NULL AND encounter_code_key NOT IN (SELECT encounter_code_key FROM encounter_code_dim) GROUP BY encounter_code_key
UNION ALL SELECT 'encounter_dim' AS table_name, 'reason_code_key' AS column_name, CAST(reason_code_key AS BIGINT) AS value, count(*) AS count FROM encounter_dim WHERE reason_code_key IS NOT NULL AND reason_code_key NOT IN (SELECT reason_code_key FROM reason_code_dim) GROUP BY reason_code_key
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'patient_key' AS column_name, CAST(patient_key AS BIGINT) AS value, count(*) AS count FROM diagnosis_fact WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM patient_dim) GROUP BY patient_key
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'encounter_key' AS column_name, CAST(encounter_key AS BIGINT) AS value, count(*) AS count FROM diagnosis_fact WHERE encounter_key IS NOT NULL AND encounter_key NOT IN (SELECT encounter_key FROM encounter_dim) GROUP BY encounter_key
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'diagnosis_key' AS column_name, CAST(diagnosis_key AS BIGINT) AS value, count(*) AS count FROM diagnosis_fact WHERE diagnosis_key IS NOT NULL AND diagnosis_key NOT IN (SELECT diagnosis_key FROM diagnosis_dim) GROUP BY diagnosis_key
UNION ALL SELECT 'medication_fact' AS table_name, 'patient_key' AS column_name, CAST(patient_key AS BIGINT) AS value, count(*) AS count FROM medication_fact WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM patient_dim) GROUP BY patient_key
UNION ALL SELECT 'medication_fact' AS table_name, 'encounter_key' AS column_name, CAST(encounter_key AS BIGINT) AS value, count(*) AS count FROM medication_fact WHERE encounter_key IS NOT NULL AND encounter_key NOT IN (SELECT encounter_key FROM encounter_dim) GROUP BY encounter_key
UNION ALL SELECT 'medication_fact' AS table_name, 'medication_key' AS column_name, CAST(medication_key AS BIGINT) AS value, count(*) AS count FROM medication_fact WHERE medication_key IS NOT NULL AND medication_key NOT IN (SELECT medication_key FROM medication_dim) GROUP BY medication_key
UNION ALL SELECT 'procedure_fact' AS table_name, 'patient_key' AS column_name, CAST(patient_key AS BIGINT) AS value, count(*) AS count FROM procedure_fact WHERE patient_key IS NOT NULL AND patient_key NOT IN (SELECT patient_key FROM patient_dim) GROUP BY patient_key
UNION ALL SELECT 'procedure_fact' AS table_name, 'encounter_key' AS column_name, CAST(encounter_key AS BIGINT) AS value, count(*) AS count FROM procedure_fact WHERE encounter_key IS NOT NULL AND encounter_key NOT IN (SELECT encounter_key FROM encounter_dim) GROUP BY encounter_key
UNION ALL SELECT 'procedure_fact' AS table_name, 'procedure_key' AS column_name, CAST(procedure_key AS BIGINT) AS value, count(*) AS count FROM procedure_fact WHERE procedure_key IS NOT NULL AND procedure_key NOT IN (SELECT procedure_key FROM procedure_dim) GROUP BY procedure_key
