WITH usual AS (
    SELECT code, units FROM observations
    WHERE units IS NOT NULL
    GROUP BY code, units
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, units) = 1
)
SELECT o.* EXCLUDE (obs_day),
       row_number() OVER (
           PARTITION BY observed_at, o.patient, encounter, category, o.code, o.description,
               value_text, o.units, value_type
       ) > 1 AS is_copy,
       e.id IS NULL AS no_encounter, p.id IS NULL AS no_patient,
       coalesce(o.patient <> e.patient, false) AS other_patient,
       coalesce(obs_day < birthdate OR obs_day > deathdate, false) AS outside_life,
       coalesce(
           NOT isnan(low_limit) AND value_num < low_limit
           OR NOT isnan(high_limit) AND value_num > high_limit, false
       ) AS implausible,
       coalesce(o.units <> usual.units, false) AS unusual_units
FROM ({{readings observations}}) o
LEFT JOIN encounters e ON e.id = o.encounter
LEFT JOIN patients p ON p.id = o.patient
LEFT JOIN analyte_limits l ON l.code = o.code
LEFT JOIN usual ON usual.code = o.code
