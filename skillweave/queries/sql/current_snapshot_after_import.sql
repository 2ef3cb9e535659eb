SELECT source_id, skill_id, name, type_name, category_id, subcategory_id, import_batch_id, imported_at
FROM snapshots_after_import
WHERE import_batch_id IN (SELECT import_batch_id FROM promotions WHERE is_last)
