SELECT DISTINCT ON (capability_id) * EXCLUDE (input)
FROM capability_inputs
ORDER BY input, list_position(['published', 'draft'], lifecycle_state),
         name, description, group_name, lifecycle_state, created_at, updated_at
