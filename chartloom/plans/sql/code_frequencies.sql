{{ranked_codes}}
