SELECT tenant_id, entity_id AS skill_id
FROM effective_overrides
WHERE kind = 'skill' AND visibility_state = 'hidden'
