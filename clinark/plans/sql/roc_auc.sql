WITH t AS (
    SELECT readmitted AS pos, chronic_dx_count + num_meds + num_procedures AS score
    FROM encounter_fact WHERE encounter_start >= DATE '2018-01-01'
), g AS (
    SELECT score, count_if(pos) AS p, count_if(NOT pos) AS n FROM t GROUP BY score
), c AS (
    SELECT p, n, COALESCE(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM g
)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN CAST(sum(p * below) + 0.5 * sum(p * n) AS DOUBLE) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc
FROM c
