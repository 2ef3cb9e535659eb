-- Every row of the ten serving tables as JSON, with its key.
SELECT table_name, cells, cells ->> key_columns[1] AS key_1, cells ->> key_columns[2] AS key_2
FROM (
    SELECT 'dim_skills' AS table_name, to_json(t) AS cells FROM dim_skills t
    UNION ALL SELECT 'dim_skill_synonyms', to_json(t) FROM dim_skill_synonyms t
    UNION ALL SELECT 'dim_skill_redirects', to_json(t) FROM dim_skill_redirects t
    UNION ALL SELECT 'bridge_skill_implies', to_json(t) FROM bridge_skill_implies t
    UNION ALL SELECT 'dim_capabilities', to_json(t) FROM dim_capabilities t
    UNION ALL SELECT 'bridge_capability_skills', to_json(t) FROM bridge_capability_skills t
    UNION ALL SELECT 'dim_skill_sources', to_json(t) FROM dim_skill_sources t
    UNION ALL SELECT 'dim_capability_sources', to_json(t) FROM dim_capability_sources t
    UNION ALL SELECT 'tenant_skill_visibility', to_json(t) FROM tenant_skill_visibility t
    UNION ALL SELECT 'tenant_capability_visibility', to_json(t) FROM tenant_capability_visibility t
)
JOIN table_rules USING (table_name)
