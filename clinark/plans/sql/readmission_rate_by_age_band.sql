SELECT CAST(floor(age_at_encounter / 10.0) * 10 AS INTEGER) AS age_band, count(*) AS encounters,
       count_if(readmitted) AS readmissions, CAST(count_if(readmitted) AS DOUBLE) / count(*) AS readmission_rate
FROM encounter_fact GROUP BY 1
