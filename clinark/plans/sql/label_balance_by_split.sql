SELECT split, count(*) AS rows, count_if(readmitted) AS positives,
       CAST(count_if(readmitted) AS DOUBLE) / count(*) AS positive_rate
FROM (SELECT CASE WHEN encounter_start < DATE '2018-01-01' THEN 'train' ELSE 'test' END AS split, readmitted
      FROM encounter_fact WHERE encounter_start IS NOT NULL)
GROUP BY split
