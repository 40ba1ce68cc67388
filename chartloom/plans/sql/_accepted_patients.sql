SELECT field['Id'] AS id, {{date birth_text}} AS birthdate, {{date death_text}} AS deathdate,
       field['SSN'] AS ssn, field['DRIVERS'] AS drivers, field['PASSPORT'] AS passport,
       field['PREFIX'] AS name_prefix, field['FIRST'] AS first_name,
       field['MIDDLE'] AS middle_name, field['LAST'] AS last_name,
       field['SUFFIX'] AS name_suffix, field['MAIDEN'] AS maiden_name,
       field['MARITAL'] AS marital, field['RACE'] AS race, field['ETHNICITY'] AS ethnicity,
       field['GENDER'] AS gender, field['BIRTHPLACE'] AS birthplace, field['ADDRESS'] AS address,
       field['CITY'] AS city, field['STATE'] AS state_name, field['COUNTY'] AS county,
       TRY_CAST({{integer fips_text}} AS INT) AS fips, field['ZIP'] AS zip,
       {{number lat_text}} AS lat, {{number lon_text}} AS lon,
       {{money expenses_text}} AS healthcare_expenses,
       {{money coverage_text}} AS healthcare_coverage,
       TRY_CAST({{integer income_text}} AS INT) AS income
FROM (
    SELECT field, field['BIRTHDATE'] AS birth_text, field['DEATHDATE'] AS death_text,
           field['FIPS'] AS fips_text, field['LAT'] AS lat_text, field['LON'] AS lon_text,
           field['HEALTHCARE_EXPENSES'] AS expenses_text,
           field['HEALTHCARE_COVERAGE'] AS coverage_text, field['INCOME'] AS income_text
    FROM ({{csv_records patients_csv}})
    WHERE is_whole
)
WHERE (birth_text IS NULL) = (birthdate IS NULL)
  AND (death_text IS NULL) = (deathdate IS NULL)
  AND (fips_text IS NULL) = (fips IS NULL)
  AND (lat_text IS NULL) = (lat IS NULL)
  AND (lon_text IS NULL) = (lon IS NULL)
  AND (expenses_text IS NULL) = (healthcare_expenses IS NULL)
  AND (coverage_text IS NULL) = (healthcare_coverage IS NULL)
  AND (income_text IS NULL) = (income IS NULL)
