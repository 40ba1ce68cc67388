SELECT field['Id'] AS id, {{instant start_text}} AS start_at, {{instant stop_text}} AS stop_at,
       field['PATIENT'] AS patient, field['ORGANIZATION'] AS organization,
       field['PROVIDER'] AS provider, field['PAYER'] AS payer,
       field['ENCOUNTERCLASS'] AS encounterclass, {{integer code_text}} AS code,
       field['DESCRIPTION'] AS description, {{money base_text}} AS base_encounter_cost,
       {{money claim_text}} AS total_claim_cost, {{money coverage_text}} AS payer_coverage,
       {{integer reason_text}} AS reasoncode, field['REASONDESCRIPTION'] AS reasondescription
FROM (
    SELECT field, field['START'] AS start_text, field['STOP'] AS stop_text,
           field['CODE'] AS code_text, field['BASE_ENCOUNTER_COST'] AS base_text,
           field['TOTAL_CLAIM_COST'] AS claim_text, field['PAYER_COVERAGE'] AS coverage_text,
           field['REASONCODE'] AS reason_text
    FROM ({{csv_records encounters_csv}})
    WHERE is_whole
)
WHERE (start_text IS NULL) = (start_at IS NULL)
  AND (stop_text IS NULL) = (stop_at IS NULL)
  AND (code_text IS NULL) = (code IS NULL)
  AND (base_text IS NULL) = (base_encounter_cost IS NULL)
  AND (claim_text IS NULL) = (total_claim_cost IS NULL)
  AND (coverage_text IS NULL) = (payer_coverage IS NULL)
  AND (reason_text IS NULL) = (reasoncode IS NULL)
