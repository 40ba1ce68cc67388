SELECT o.patient, observed_at, encounter, o.code, candidates.*
FROM (SELECT * FROM observations ANTI JOIN encounters ON id = encounter) o,
LATERAL (
    SELECT count(*) AS n_candidates, first(id ORDER BY start_at DESC, id) AS proposed_encounter
    FROM encounters e
    WHERE e.patient = o.patient AND o.observed_at BETWEEN start_at AND stop_at
) candidates
