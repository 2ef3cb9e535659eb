SELECT source_id, first(import_batch_id ORDER BY age DESC) AS first_batch_id, skill_id,
       name, type_name, description, category_id, subcategory_id, count(*)::INTEGER AS batch_count,
       first(valid_from ORDER BY age DESC) AS valid_from, first(valid_to ORDER BY age) AS valid_to
FROM (
    SELECT *, age - row_number() OVER (
        PARTITION BY source_id, name, type_name, description, category_id, subcategory_id ORDER BY age) AS run
    FROM feed_snapshots JOIN feed_lineage USING (import_batch_id)
)
GROUP BY source_id, skill_id, name, type_name, description, category_id, subcategory_id, run
