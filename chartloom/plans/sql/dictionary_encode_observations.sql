SELECT observed_at, {{code_of patient}} AS patient_no, {{code_of encounter}} AS encounter_no,
       {{code_of category}} AS category_no, {{code_of code}} AS code_no,
       {{code_of description}} AS description_no, value_text, {{code_of units}} AS units_no,
       {{code_of value_type}} AS value_type_no
FROM observations
