SELECT encounter_key, encounter_id, patient_key, start_date, end_date, organization_key, provider_key,
       payer_key, encounter_class_key, encounter_code_key, reason_code_key, base_encounter_cost, total_claim_cost,
       payer_coverage
FROM encounter_dim
