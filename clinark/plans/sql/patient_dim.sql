SELECT patient_key, patient_id, birthdate, gender_key, race_key, ethnicity_key FROM patient_dim
