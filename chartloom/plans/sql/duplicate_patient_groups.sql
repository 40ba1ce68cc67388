{{patient_groups}}
