SELECT capability_id, source, source_id, min(created_at) AS imported_at
FROM feed_capabilities
GROUP BY ALL
