SELECT slug(subcategory_name) AS capability_id, subcategory_name AS name, NULL::VARCHAR AS description,
       category_name AS group_name, 'published' AS lifecycle_state, min(imported_at) AS created_at,
       max(imported_at) AS updated_at, 'feed' AS source, subcategory_id::VARCHAR AS source_id
FROM current_feed_snapshot
WHERE subcategory_id IS NOT NULL
GROUP BY ALL
