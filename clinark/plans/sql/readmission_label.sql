SELECT encounter_key, readmitted FROM readmission_label
