SELECT fold(entity_id) AS skill_id, fold(source) AS source, trim(source_id, ' ') AS source_id,
       trim(source_uri, ' ') AS source_uri, imported_at
FROM curated_sources
WHERE kind = 'skill'
