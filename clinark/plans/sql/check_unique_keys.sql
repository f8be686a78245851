SELECT 'gender_dim' AS table_name, 'gender_key' AS columns, CAST(gender_key AS VARCHAR) AS value, count(*) AS occurrences FROM gender_dim WHERE gender_key IS NOT NULL GROUP BY gender_key HAVING count(*) > 1
UNION ALL SELECT 'gender_dim' AS table_name, 'description' AS columns, CAST(description AS VARCHAR) AS value, count(*) AS occurrences FROM gender_dim WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
UNION ALL SELECT 'race_dim' AS table_name, 'race_key' AS columns, CAST(race_key AS VARCHAR) AS value, count(*) AS occurrences FROM race_dim WHERE race_key IS NOT NULL GROUP BY race_key HAVING count(*) > 1
UNION ALL SELECT 'race_dim' AS table_name, 'description' AS columns, CAST(description AS VARCHAR) AS value, count(*) AS occurrences FROM race_dim WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
UNION ALL SELECT 'ethnicity_dim' AS table_name, 'ethnicity_key' AS columns, CAST(ethnicity_key AS VARCHAR) AS value, count(*) AS occurrences FROM ethnicity_dim WHERE ethnicity_key IS NOT NULL GROUP BY ethnicity_key HAVING count(*) > 1
UNION ALL SELECT 'ethnicity_dim' AS table_name, 'description' AS columns, CAST(description AS VARCHAR) AS value, count(*) AS occurrences FROM ethnicity_dim WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
UNION ALL SELECT 'encounter_class_dim' AS table_name, 'encounter_class_key' AS columns, CAST(encounter_class_key AS VARCHAR) AS value, count(*) AS occurrences FROM encounter_class_dim WHERE encounter_class_key IS NOT NULL GROUP BY encounter_class_key HAVING count(*) > 1
UNION ALL SELECT 'encounter_class_dim' AS table_name, 'description' AS columns, CAST(description AS VARCHAR) AS value, count(*) AS occurrences FROM encounter_class_dim WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
UNION ALL SELECT 'organization_dim' AS table_name, 'organization_key' AS columns, CAST(organization_key AS VARCHAR) AS value, count(*) AS occurrences FROM organization_dim WHERE organization_key IS NOT NULL GROUP BY organization_key HAVING count(*) > 1
UNION ALL SELECT 'organization_dim' AS table_name, 'description' AS columns, CAST(description AS VARCHAR) AS value, count(*) AS occurrences FROM organization_dim WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
UNION ALL SELECT 'provider_dim' AS table_name, 'provider_key' AS columns, CAST(provider_key AS VARCHAR) AS value, count(*) AS occurrences FROM provider_dim WHERE provider_key IS NOT NULL GROUP BY provider_key HAVING count(*) > 1
UNION ALL SELECT 'provider_dim' AS table_name, 'description' AS columns, CAST(description AS VARCHAR) AS value, count(*) AS occurrences FROM provider_dim WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
UNION ALL SELECT 'payer_dim' AS table_name, 'payer_key' AS columns, CAST(payer_key AS VARCHAR) AS value, count(*) AS occurrences FROM payer_dim WHERE payer_key IS NOT NULL GROUP BY payer_key HAVING count(*) > 1
UNION ALL SELECT 'payer_dim' AS table_name, 'description' AS columns, CAST(description AS VARCHAR) AS value, count(*) AS occurrences FROM payer_dim WHERE description IS NOT NULL GROUP BY description HAVING count(*) > 1
UNION ALL SELECT 'diagnosis_dim' AS table_name, 'diagnosis_key' AS columns, CAST(diagnosis_key AS VARCHAR) AS value, count(*) AS occurrences FROM diagnosis_dim WHERE diagnosis_key IS NOT NULL GROUP BY diagnosis_key HAVING count(*) > 1
UNION ALL SELECT 'diagnosis_dim' AS table_name, 'code' AS columns, CAST(code AS VARCHAR) AS value, count(*) AS occurrences FROM diagnosis_dim WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'medication_dim' AS table_name, 'medication_key' AS columns, CAST(medication_key AS VARCHAR) AS value, count(*) AS occurrences FROM medication_dim WHERE medication_key IS NOT NULL GROUP BY medication_key HAVING count(*) > 1
UNION ALL SELECT 'medication_dim' AS table_name, 'code' AS columns, CAST(code AS VARCHAR) AS value, count(*) AS occurrences FROM medication_dim WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'procedure_dim' AS table_name, 'procedure_key' AS columns, CAST(procedure_key AS VARCHAR) AS value, count(*) AS occurrences FROM procedure_dim WHERE procedure_key IS NOT NULL GROUP BY procedure_key HAVING count(*) > 1
UNION ALL SELECT 'procedure_dim' AS table_name, 'code' AS columns, CAST(code AS VARCHAR) AS value, count(*) AS occurrences FROM procedure_dim WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'encounter_code_dim' AS table_name, 'encounter_code_key' AS columns, CAST(encounter_code_key AS VARCHAR) AS value, count(*) AS occurrences FROM encounter_code_dim WHERE encounter_code_key IS NOT NULL GROUP BY encounter_code_key HAVING count(*) > 1
UNION ALL SELECT 'encounter_code_dim' AS table_name, 'code' AS columns, CAST(code AS VARCHAR) AS value, count(*) AS occurrences FROM encounter_code_dim WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'reason_code_dim' AS table_name, 'reason_code_key' AS columns, CAST(reason_code_key AS VARCHAR) AS value, count(*) AS occurrences FROM reason_code_dim WHERE reason_code_key IS NOT NULL GROUP BY reason_code_key HAVING count(*) > 1
UNION ALL SELECT 'reason_code_dim' AS table_name, 'code' AS columns, CAST(code AS VARCHAR) AS value, count(*) AS occurrences FROM reason_code_dim WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'patient_dim' AS table_name, 'patient_key' AS columns, CAST(patient_key AS VARCHAR) AS value, count(*) AS occurrences FROM patient_dim WHERE patient_key IS NOT NULL GROUP BY patient_key HAVING count(*) > 1
UNION ALL SELECT 'patient_dim' AS table_name, 'patient_id' AS columns, CAST(patient_id AS VARCHAR) AS value, count(*) AS occurrences FROM patient_dim WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_key' AS columns, CAST(encounter_key AS VARCHAR) AS value, count(*) AS occurrences FROM encounter_dim WHERE encounter_key IS NOT NULL GROUP BY encounter_key HAVING count(*) > 1
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_id' AS columns, CAST(encounter_id AS VARCHAR) AS value, count(*) AS occurrences FROM encounter_dim WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'diagnosis_fact_key' AS columns, CAST(diagnosis_fact_key AS VARCHAR) AS value, count(*) AS occurrences FROM diagnosis_fact WHERE diagnosis_fact_key IS NOT NULL GROUP BY diagnosis_fact_key HAVING count(*) > 1
UNION ALL SELECT 'medication_fact' AS table_name, 'medication_fact_key' AS columns, CAST(medication_fact_key AS VARCHAR) AS value, count(*) AS occurrences FROM medication_fact WHERE medication_fact_key IS NOT NULL GROUP BY medication_fact_key HAVING count(*) > 1
UNION ALL SELECT 'procedure_fact' AS table_name, 'procedure_fact_key' AS columns, CAST(procedure_fact_key AS VARCHAR) AS value, count(*) AS occurrences FROM procedure_fact WHERE procedure_fact_key IS NOT NULL GROUP BY procedure_fact_key HAVING count(*) > 1
UNION ALL SELECT 'encounter_fact' AS table_name, 'encounter_key' AS columns, CAST(encounter_key AS VARCHAR) AS value, count(*) AS occurrences FROM encounter_fact WHERE encounter_key IS NOT NULL GROUP BY encounter_key HAVING count(*) > 1
