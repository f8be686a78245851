SELECT * FROM procedure_fact
