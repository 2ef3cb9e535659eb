SELECT * EXCLUDE (kind) RENAME (entity_id AS capability_id)
FROM cleaned_overrides
WHERE kind = 'capability'
