SELECT *, {{number value_text}} AS value_num, {{day observed_at}} AS obs_day
FROM $input
