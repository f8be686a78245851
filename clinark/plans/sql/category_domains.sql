SELECT DISTINCT dimension, lower(description) AS label FROM (
    SELECT 'gender' AS dimension, description FROM gender_dim
    UNION ALL SELECT 'race', description FROM race_dim
    UNION ALL SELECT 'ethnicity', description FROM ethnicity_dim)
