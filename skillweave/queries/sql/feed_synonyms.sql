SELECT skill_id, fold(name) AS synonym, true AS is_preferred, 'feed' AS source
FROM current_feed_snapshot
