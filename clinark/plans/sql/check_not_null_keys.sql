SELECT 'gender_dim' AS table_name, 'gender_key' AS column_name, count_if(gender_key IS NULL) AS nulls FROM gender_dim
UNION ALL SELECT 'gender_dim' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS nulls FROM gender_dim
UNION ALL SELECT 'race_dim' AS table_name, 'race_key' AS column_name, count_if(race_key IS NULL) AS nulls FROM race_dim
UNION ALL SELECT 'race_dim' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS nulls FROM race_dim
UNION ALL SELECT 'ethnicity_dim' AS table_name, 'ethnicity_key' AS column_name, count_if(ethnicity_key IS NULL) AS nulls FROM ethnicity_dim
UNION ALL SELECT 'ethnicity_dim' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS nulls FROM ethnicity_dim
UNION ALL SELECT 'encounter_class_dim' AS table_name, 'encounter_class_key' AS column_name, count_if(encounter_class_key IS NULL) AS nulls FROM encounter_class_dim
UNION ALL SELECT 'encounter_class_dim' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS nulls FROM encounter_class_dim
UNION ALL SELECT 'organization_dim' AS table_name, 'organization_key' AS column_name, count_if(organization_key IS NULL) AS nulls FROM organization_dim
UNION ALL SELECT 'organization_dim' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS nulls FROM organization_dim
UNION ALL SELECT 'provider_dim' AS table_name, 'provider_key' AS column_name, count_if(provider_key IS NULL) AS nulls FROM provider_dim
UNION ALL SELECT 'provider_dim' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS nulls FROM provider_dim
UNION ALL SELECT 'payer_dim' AS table_name, 'payer_key' AS column_name, count_if(payer_key IS NULL) AS nulls FROM payer_dim
UNION ALL SELECT 'payer_dim' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS nulls FROM payer_dim
UNION ALL SELECT 'diagnosis_dim' AS table_name, 'diagnosis_key' AS column_name, count_if(diagnosis_key IS NULL) AS nulls FROM diagnosis_dim
UNION ALL SELECT 'diagnosis_dim' AS table_name, 'code' AS column_name, count_if(code IS NULL) AS nulls FROM diagnosis_dim
UNION ALL SELECT 'medication_dim' AS table_name, 'medication_key' AS column_name, count_if(medication_key IS NULL) AS nulls FROM medication_dim
UNION ALL SELECT 'medication_dim' AS table_name, 'code' AS column_name, count_if(code IS NULL) AS nulls FROM medication_dim
UNION ALL SELECT 'procedure_dim' AS table_name, 'procedure_key' AS column_name, count_if(procedure_key IS NULL) AS nulls FROM procedure_dim
UNION ALL SELECT 'procedure_dim' AS table_name, 'code' AS column_name, count_if(code IS NULL) AS nulls FROM procedure_dim
UNION ALL SELECT 'encounter_code_dim' AS table_name, 'encounter_code_key' AS column_name, count_if(encounter_code_key IS NULL) AS nulls FROM encounter_code_dim
UNION ALL SELECT 'encounter_code_dim' AS table_name, 'code' AS column_name, count_if(code IS NULL) AS nulls FROM encounter_code_dim
UNION ALL SELECT 'reason_code_dim' AS table_name, 'reason_code_key' AS column_name, count_if(reason_code_key IS NULL) AS nulls FROM reason_code_dim
UNION ALL SELECT 'reason_code_dim' AS table_name, 'code' AS column_name, count_if(code IS NULL) AS nulls FROM reason_code_dim
UNION ALL SELECT 'patient_dim' AS table_name, 'patient_key' AS column_name, count_if(patient_key IS NULL) AS nulls FROM patient_dim
UNION ALL SELECT 'patient_dim' AS table_name, 'patient_id' AS column_name, count_if(patient_id IS NULL) AS nulls FROM patient_dim
UNION ALL SELECT 'patient_dim' AS table_name, 'gender_key' AS column_name, count_if(gender_key IS NULL) AS nulls FROM patient_dim
UNION ALL SELECT 'patient_dim' AS table_name, 'race_key' AS column_name, count_if(race_key IS NULL) AS nulls FROM patient_dim
UNION ALL SELECT 'patient_dim' AS table_name, 'ethnicity_key' AS column_name, count_if(ethnicity_key IS NULL) AS nulls FROM patient_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_key' AS column_name, count_if(encounter_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_id' AS column_name, count_if(encounter_id IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'patient_key' AS column_name, count_if(patient_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'organization_key' AS column_name, count_if(organization_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'provider_key' AS column_name, count_if(provider_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'payer_key' AS column_name, count_if(payer_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_class_key' AS column_name, count_if(encounter_class_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'encounter_code_key' AS column_name, count_if(encounter_code_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'encounter_dim' AS table_name, 'reason_code_key' AS column_name, count_if(reason_code_key IS NULL) AS nulls FROM encounter_dim
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'diagnosis_fact_key' AS column_name, count_if(diagnosis_fact_key IS NULL) AS nulls FROM diagnosis_fact
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'patient_key' AS column_name, count_if(patient_key IS NULL) AS nulls FROM diagnosis_fact
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'encounter_key' AS column_name, count_if(encounter_key IS NULL) AS nulls FROM diagnosis_fact
UNION ALL SELECT 'diagnosis_fact' AS table_name, 'diagnosis_key' AS column_name, count_if(diagnosis_key IS NULL) AS nulls FROM diagnosis_fact
UNION ALL SELECT 'medication_fact' AS table_name, 'medication_fact_key' AS column_name, count_if(medication_fact_key IS NULL) AS nulls FROM medication_fact
UNION ALL SELECT 'medication_fact' AS table_name, 'patient_key' AS column_name, count_if(patient_key IS NULL) AS nulls FROM medication_fact
UNION ALL SELECT 'medication_fact' AS table_name, 'encounter_key' AS column_name, count_if(encounter_key IS NULL) AS nulls FROM medication_fact
UNION ALL SELECT 'medication_fact' AS table_name, 'medication_key' AS column_name, count_if(medication_key IS NULL) AS nulls FROM medication_fact
UNION ALL SELECT 'procedure_fact' AS table_name, 'procedure_fact_key' AS column_name, count_if(procedure_fact_key IS NULL) AS nulls FROM procedure_fact
UNION ALL SELECT 'procedure_fact' AS table_name, 'patient_key' AS column_name, count_if(patient_key IS NULL) AS nulls FROM procedure_fact
UNION ALL SELECT 'procedure_fact' AS table_name, 'encounter_key' AS column_name, count_if(encounter_key IS NULL) AS nulls FROM procedure_fact
UNION ALL SELECT 'procedure_fact' AS table_name, 'procedure_key' AS column_name, count_if(procedure_key IS NULL) AS nulls FROM procedure_fact
UNION ALL SELECT 'encounter_fact' AS table_name, 'encounter_key' AS column_name, count_if(encounter_key IS NULL) AS nulls FROM encounter_fact
UNION ALL SELECT 'encounter_fact' AS table_name, 'patient_key' AS column_name, count_if(patient_key IS NULL) AS nulls FROM encounter_fact
