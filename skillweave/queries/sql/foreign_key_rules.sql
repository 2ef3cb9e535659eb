SELECT *, if(column_name = 'capability_id', 'dim_capabilities', 'dim_skills') AS parent
FROM (VALUES
    ('dim_skill_synonyms', 'skill_id'),
    ('dim_skill_redirects', 'to_skill_id'),
    ('bridge_skill_implies', 'from_skill_id'),
    ('bridge_skill_implies', 'to_skill_id'),
    ('bridge_capability_skills', 'capability_id'),
    ('bridge_capability_skills', 'skill_id'),
    ('dim_skill_sources', 'skill_id'),
    ('dim_capability_sources', 'capability_id'),
    ('tenant_skill_visibility', 'skill_id'),
    ('tenant_capability_visibility', 'capability_id')
) rules(table_name, column_name)
