SELECT * FROM encounter_fact
