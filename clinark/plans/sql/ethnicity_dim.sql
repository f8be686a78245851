SELECT ethnicity_key, description FROM ethnicity_dim
