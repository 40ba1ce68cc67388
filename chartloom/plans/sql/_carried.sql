last_value($input IGNORE NULLS) OVER so_far
