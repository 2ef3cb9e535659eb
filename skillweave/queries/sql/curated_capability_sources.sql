SELECT fold(entity_id) AS capability_id, fold(source) AS source, trim(source_id, ' ') AS source_id, imported_at
FROM curated_sources
WHERE kind = 'capability'
