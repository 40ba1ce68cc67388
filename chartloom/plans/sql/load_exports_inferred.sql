{{loaded_columns patients_csv}}
UNION ALL
{{loaded_columns encounters_csv}}
UNION ALL
{{loaded_columns observations_csv}}
