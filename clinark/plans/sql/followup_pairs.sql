SELECT a.encounter_key AS index_encounter_key, b.encounter_key AS followup_encounter_key, a.patient_key,
       CAST(b.start_date - a.end_date AS INTEGER) AS gap_days
FROM encounter_dim a JOIN encounter_dim b
  ON a.patient_key = b.patient_key AND a.encounter_key <> b.encounter_key
 AND b.start_date > a.end_date AND b.start_date <= a.end_date + 30
