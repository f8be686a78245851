SELECT c.description AS encounter_class, count(*) AS encounters, count_if(f.readmitted) AS readmissions,
       CAST(count_if(f.readmitted) AS DOUBLE) / count(*) AS readmission_rate
FROM encounter_fact f JOIN encounter_dim e ON f.encounter_key = e.encounter_key
JOIN encounter_class_dim c ON e.encounter_class_key = c.encounter_class_key
GROUP BY c.description
