WITH changes AS (
    SELECT source_id, 'added' AS change_type
    FROM current_feed_snapshot ANTI JOIN previous_feed_snapshot USING (source_id)
    UNION ALL
    SELECT source_id, 'removed' FROM previous_feed_snapshot ANTI JOIN current_feed_snapshot USING (source_id)
    UNION ALL
    SELECT source_id, if(column_name = 'name', 'renamed', split_part(column_name, '_', 1) || '_changed')
    FROM feed_column_changes WHERE reported
)
SELECT source_id, p.name AS prev_name, c.name AS curr_name,
       p.type_name AS prev_type_name, c.type_name AS curr_type_name,
       p.description AS prev_description, c.description AS curr_description,
       p.category_id AS prev_category_id, c.category_id AS curr_category_id,
       p.subcategory_id AS prev_subcategory_id, c.subcategory_id AS curr_subcategory_id, change_type
FROM changes
LEFT JOIN previous_feed_snapshot p USING (source_id)
LEFT JOIN current_feed_snapshot c USING (source_id)
