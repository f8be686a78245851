SELECT natural_key, CAST(1000000 + row_number() OVER (ORDER BY natural_key) AS BIGINT) AS surrogate_key
FROM (SELECT DISTINCT encounter AS natural_key FROM procedures WHERE encounter IS NOT NULL)
