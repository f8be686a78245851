SELECT encounter_class_key, description FROM encounter_class_dim
