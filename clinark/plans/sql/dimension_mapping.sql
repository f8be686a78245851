SELECT dimension, label, CAST(max(key) AS INTEGER) AS key FROM (
    SELECT 'gender' AS dimension, lower(description) AS label, gender_key AS key FROM gender_dim
    UNION ALL SELECT 'race', lower(description), race_key FROM race_dim
    UNION ALL SELECT 'ethnicity', lower(description), ethnicity_key FROM ethnicity_dim)
GROUP BY dimension, label
