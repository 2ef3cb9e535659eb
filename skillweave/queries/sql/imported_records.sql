-- The accepted records with their skill ids. Claims are served one by one, each against a list of the taken ids.
-- Only ids that are equal without their numeric suffixes can compete, so each such family has a list of its own.
WITH RECURSIVE records AS (
    SELECT f.*, e.import_batch_id, e.received_at AS imported_at,
           row_number() OVER (ORDER BY received_at, version_label, file_position) AS arrival
    FROM flatten_feed_records f
    JOIN accepted_elements e USING (version_label, file_position, source_id)
), claims AS (
    SELECT *, regexp_replace(base, '(-\d+)+$', '') AS family,
           row_number() OVER (PARTITION BY family ORDER BY arrival) AS turn
    FROM (
        SELECT DISTINCT ON (source_id) source_id, arrival, coalesce(nullif(slug(lowered), ''), 'unnamed') AS base
        FROM (SELECT *, lower(replace(name, chr(304), 'i' || chr(775))) AS lowered FROM records)
        ANTI JOIN feed_sightings USING (source_id)
        ORDER BY arrival
    )
), served(family, turn, taken) AS (
    SELECT family, 0::BIGINT, coalesce(list(skill_id) FILTER (skill_id IS NOT NULL), [])
    FROM (SELECT DISTINCT family FROM claims)
    LEFT JOIN feed_sightings ON family = regexp_replace(skill_id, '(-\d+)+$', '')
    GROUP BY family
    UNION ALL
    SELECT c.family, c.turn, list_append(taken, [
        id FOR id IN [if(n = 1, base, base || '-' || n) FOR n IN range(1, len(taken) + 2)] IF id NOT IN taken
    ][1])
    FROM served s
    JOIN claims c ON c.family = s.family AND c.turn = s.turn + 1
), ids AS (
    SELECT source_id, taken[-1] AS skill_id, arrival AS issued_at FROM claims JOIN served USING (family, turn)
    UNION ALL SELECT source_id, skill_id, 0 FROM feed_sightings
)
SELECT records.*, skill_id, arrival = issued_at AS is_new
FROM records
JOIN ids USING (source_id)
