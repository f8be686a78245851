SELECT encounter_code_key, code, description FROM encounter_code_dim
