SELECT source_id, skill_id,
       first(seen_at ORDER BY arrival) AS first_seen_at, last(seen_at ORDER BY arrival) AS last_seen_at,
       first(name ORDER BY arrival) AS first_name, last(name ORDER BY arrival) AS last_name
FROM (
    SELECT source_id, skill_id, arrival, imported_at AS seen_at, name FROM imported_records
    UNION ALL SELECT source_id, skill_id, -2, first_seen_at, first_name FROM feed_sightings
    UNION ALL SELECT source_id, skill_id, -1, last_seen_at, last_name FROM feed_sightings
)
GROUP BY ALL
