-- Each serving table's key, and its required columns outside the key.
SELECT *
FROM (VALUES
    ('dim_skills', ['skill_id'], ['name', 'skill_type', 'lifecycle_state', 'created_at', 'updated_at']),
    ('dim_skill_synonyms', ['skill_id', 'synonym'], ['is_preferred', 'source']),
    ('dim_skill_redirects', ['from_skill_id'], ['to_skill_id', 'reason', 'created_at']),
    ('bridge_skill_implies', ['from_skill_id', 'to_skill_id'],
     ['strength', 'source', 'lifecycle_state', 'created_at', 'updated_at']),
    ('dim_capabilities', ['capability_id'], ['name', 'lifecycle_state', 'created_at', 'updated_at']),
    ('bridge_capability_skills', ['capability_id', 'skill_id'], ['weight', 'source']),
    ('dim_skill_sources', ['skill_id', 'source'], ['source_id', 'imported_at']),
    ('dim_capability_sources', ['capability_id', 'source'], ['source_id', 'imported_at']),
    ('tenant_skill_visibility', ['tenant_id', 'skill_id'], ['visibility_state', 'updated_at']),
    ('tenant_capability_visibility', ['tenant_id', 'capability_id'], ['visibility_state', 'updated_at'])
) rules(table_name, key_columns, other_required)
