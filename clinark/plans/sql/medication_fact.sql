SELECT * FROM medication_fact
