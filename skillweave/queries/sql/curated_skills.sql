SELECT fold(entity_id) AS skill_id, trim(name, ' ') AS name, trim(description, ' ') AS description,
       fold(skill_type) AS skill_type, fold(lifecycle_state) AS lifecycle_state, created_at, updated_at
FROM curated_entities
WHERE kind = 'skill'
