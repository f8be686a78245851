WITH held AS (
    SELECT encounter_key, condition
    FROM (UNPIVOT (SELECT encounter_key, has_diabetes, has_hypertension, has_copd, has_asthma, has_heart_failure,
                          has_arthritis, has_depression, has_kidney_disease, has_cancer, has_alzheimers
                   FROM diagnosis_features)
          ON COLUMNS(* EXCLUDE encounter_key) INTO NAME condition VALUE flag)
    WHERE flag
), earlier AS (
    SELECT e.encounter_key, e.start_date, p.encounter_key AS earlier_key, p.start_date AS earlier_start,
           p.end_date AS earlier_end
    FROM encounter_dim e JOIN encounter_dim p ON e.patient_key = p.patient_key AND p.start_date < e.start_date
), visits AS (
    SELECT encounter_key, count(*) FILTER (WHERE start_date - earlier_start <= 365) AS visits_past_year,
           min(start_date - earlier_end) FILTER (WHERE earlier_end < start_date) AS days_since_last_visit
    FROM earlier GROUP BY encounter_key
), known AS (
    SELECT encounter_key, count(DISTINCT condition) AS conditions
    FROM (SELECT encounter_key, condition FROM held
          UNION ALL
          SELECT r.encounter_key, h.condition FROM earlier r JOIN held h ON h.encounter_key = r.earlier_key)
    GROUP BY encounter_key
)
SELECT e.encounter_key, COALESCE(v.visits_past_year, 0) AS visits_past_year, v.days_since_last_visit,
       COALESCE(k.conditions, 0) AS known_conditions
FROM encounter_dim e
LEFT JOIN visits v ON v.encounter_key = e.encounter_key
LEFT JOIN known k ON k.encounter_key = e.encounter_key
