SELECT version_label, source_id, name, skill_id, is_new
FROM imported_records
