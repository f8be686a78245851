SELECT race_key, description FROM race_dim
