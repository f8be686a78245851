SELECT medication_key, code, description FROM medication_dim
