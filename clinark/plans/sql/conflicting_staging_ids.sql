SELECT 'patients' AS table_name, id, versions FROM patient_conflicts
UNION ALL
SELECT 'encounters', id, versions FROM encounter_conflicts
