SELECT fold(entity_id) AS capability_id, trim(name, ' ') AS name, trim(description, ' ') AS description,
       trim(group_name, ' ') AS group_name, fold(lifecycle_state) AS lifecycle_state, created_at, updated_at
FROM curated_entities
WHERE kind = 'capability'
