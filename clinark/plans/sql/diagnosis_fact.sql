SELECT * FROM diagnosis_fact
