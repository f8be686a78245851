SELECT 'gender_dim' AS table_name, count(*) AS row_count FROM gender_dim
UNION ALL SELECT 'race_dim', count(*) FROM race_dim
UNION ALL SELECT 'ethnicity_dim', count(*) FROM ethnicity_dim
UNION ALL SELECT 'encounter_class_dim', count(*) FROM encounter_class_dim
UNION ALL SELECT 'encounter_code_dim', count(*) FROM encounter_code_dim
UNION ALL SELECT 'reason_code_dim', count(*) FROM reason_code_dim
UNION ALL SELECT 'diagnosis_dim', count(*) FROM diagnosis_dim
UNION ALL SELECT 'medication_dim', count(*) FROM medication_dim
UNION ALL SELECT 'procedure_dim', count(*) FROM procedure_dim
UNION ALL SELECT 'organization_dim', count(*) FROM organization_dim
UNION ALL SELECT 'provider_dim', count(*) FROM provider_dim
UNION ALL SELECT 'payer_dim', count(*) FROM payer_dim
UNION ALL SELECT 'patient_dim', count(*) FROM patient_dim
UNION ALL SELECT 'encounter_dim', count(*) FROM encounter_dim
UNION ALL SELECT 'diagnosis_fact', count(*) FROM diagnosis_fact
UNION ALL SELECT 'medication_fact', count(*) FROM medication_fact
UNION ALL SELECT 'procedure_fact', count(*) FROM procedure_fact
UNION ALL SELECT 'encounter_fact', count(*) FROM encounter_fact
