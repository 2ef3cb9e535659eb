SELECT import_batch_id, source_id, skill_id, name, type_name, description, category_id, subcategory_id, imported_at
FROM (FROM feed_snapshots UNION ALL BY NAME FROM imported_records)
