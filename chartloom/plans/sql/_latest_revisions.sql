SELECT *
FROM encounter_revisions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, revision_id DESC) = 1
