WITH compared AS (
    SELECT source_id, column_name, to_json(p) ->> column_name AS prev_value, to_json(c) ->> column_name AS curr_value,
           list_position(['name', 'type_name', 'description', 'category_id', 'subcategory_id'], column_name) AS place
    FROM previous_feed_snapshot p
    JOIN current_feed_snapshot c USING (source_id),
    unnest(json_keys(to_json(c))) names(column_name)
    WHERE column_name NOT IN ('import_batch_id', 'source_id', 'skill_id', 'payload', 'imported_at')
)
SELECT * EXCLUDE (place), coalesce(place = min(place) OVER (PARTITION BY source_id), false) AS reported
FROM compared
WHERE prev_value IS DISTINCT FROM curr_value
