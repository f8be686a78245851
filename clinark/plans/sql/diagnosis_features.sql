SELECT * FROM diagnosis_features
