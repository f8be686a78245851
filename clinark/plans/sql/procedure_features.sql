SELECT * FROM procedure_features
