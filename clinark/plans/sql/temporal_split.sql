SELECT encounter_key, CASE WHEN encounter_start < DATE '2018-01-01' THEN 'train' ELSE 'test' END AS split
FROM encounter_fact WHERE encounter_start IS NOT NULL
