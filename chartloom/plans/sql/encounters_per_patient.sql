{{encounter_counts encounters}}
