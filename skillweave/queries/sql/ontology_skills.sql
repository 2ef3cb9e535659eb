SELECT DISTINCT ON (skill_id)
       slug(name) AS skill_id, name, NULL::VARCHAR AS description, 'hard' AS skill_type,
       'published' AS lifecycle_state, imported_at AS created_at, imported_at AS updated_at, 'ontology' AS source
FROM ontology_records
WHERE kind = 'skill'
ORDER BY name
