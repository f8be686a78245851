SELECT encounter_key, readmitted,
       CAST(floor((row_number() OVER (PARTITION BY readmitted ORDER BY encounter_start, encounter_key) - 1) * 5
                  / count(*) OVER (PARTITION BY readmitted)) AS INTEGER) AS fold
FROM encounter_fact WHERE encounter_start < DATE '2018-01-01'
