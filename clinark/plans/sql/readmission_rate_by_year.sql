SELECT CAST(year(encounter_start) AS INTEGER) AS start_year, count(*) AS encounters,
       count_if(readmitted) AS readmissions, CAST(count_if(readmitted) AS DOUBLE) / count(*) AS readmission_rate
FROM encounter_fact WHERE encounter_start IS NOT NULL GROUP BY 1
