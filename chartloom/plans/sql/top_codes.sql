SELECT code, description, n_rows FROM ({{ranked_codes}}) WHERE rank_no <= 10
