SELECT gender_key, description FROM gender_dim
