SELECT procedure_key, code, description FROM procedure_dim
