SELECT encounter_key, age_at_encounter FROM age_at_encounter
