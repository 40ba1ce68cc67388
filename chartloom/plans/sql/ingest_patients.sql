{{accepted_patients}}
