SELECT slug(subcategory_name) AS capability_id, skill_id, 1.00 AS weight, 'feed' AS source
FROM current_feed_snapshot
WHERE subcategory_id IS NOT NULL
