SELECT source_id, min(skill_id) AS skill_id, min(imported_at) AS first_seen_at, max(imported_at) AS last_seen_at,
       first(name ORDER BY imported_at, import_batch_id) AS first_name,
       last(name ORDER BY imported_at, import_batch_id) AS last_name, count(*) AS batch_count
FROM feed_snapshots
GROUP BY source_id
