{{accepted_encounters}}
