WITH records AS ({{exported_observations}})
{{code_stats records}}
