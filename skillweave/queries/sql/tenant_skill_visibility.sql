SELECT * EXCLUDE (kind) RENAME (entity_id AS skill_id)
FROM cleaned_overrides
WHERE kind = 'skill'
