WITH t AS (
    SELECT CASE WHEN readmitted THEN 1 ELSE 0 END AS label,
           CASE WHEN COALESCE(age_at_encounter, 0) >= 65 THEN 1 ELSE 0 END AS pred
    FROM encounter_fact WHERE encounter_start >= DATE '2018-01-01'
)
SELECT CASE WHEN count_if(label = 1) > 0 AND count_if(label = 0) > 0
            THEN (CAST(count_if(label = 1 AND pred = 1) AS DOUBLE) / count_if(label = 1)
                  + CAST(count_if(label = 0 AND pred = 0) AS DOUBLE) / count_if(label = 0)) / 2 END AS auc
FROM t
