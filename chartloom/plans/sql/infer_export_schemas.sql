{{inferred_types patients_csv}}
UNION ALL
{{inferred_types encounters_csv}}
UNION ALL
{{inferred_types observations_csv}}
