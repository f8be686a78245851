SELECT diagnosis_key, code, description FROM diagnosis_dim
