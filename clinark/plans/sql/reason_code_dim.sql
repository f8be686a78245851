SELECT reason_code_key, code, description FROM reason_code_dim
