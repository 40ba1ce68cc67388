SELECT *
FROM $input UNPIVOT (
    entry_text FOR column_name
    IN (patient, encounter, category, code, description, units, value_type)
)
