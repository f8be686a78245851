SELECT * FROM medication_features
