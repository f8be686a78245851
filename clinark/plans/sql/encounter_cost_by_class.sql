SELECT c.description AS encounter_class, count(*) AS encounters,
       sum(CAST(e.total_claim_cost AS DOUBLE)) AS total_claim, sum(CAST(e.payer_coverage AS DOUBLE)) AS total_coverage,
       avg(CAST(e.base_encounter_cost AS DOUBLE)) AS avg_base,
       sum(CAST(e.payer_coverage AS DOUBLE)) / sum(CAST(e.total_claim_cost AS DOUBLE)) AS coverage_share
FROM encounter_dim e JOIN encounter_class_dim c ON e.encounter_class_key = c.encounter_class_key
GROUP BY c.description
