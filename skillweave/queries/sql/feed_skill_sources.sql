SELECT skill_id, 'feed' AS source, source_id, info_url AS source_uri, imported_at
FROM current_feed_snapshot
