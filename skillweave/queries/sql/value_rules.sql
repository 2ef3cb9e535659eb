-- The accepted values of a column, by layer.
SELECT unnest(layers) AS layer, * EXCLUDE (layers)
FROM (VALUES
    (['curated', 'feed', 'serving'], 'dim_skills', 'skill_type', ['hard', 'soft']),
    (['curated', 'serving'], 'dim_skills', 'lifecycle_state', ['draft', 'published', 'deprecated', 'suppressed']),
    (['curated', 'serving'], 'dim_capabilities', 'lifecycle_state', ['draft', 'published', 'deprecated', 'suppressed']),
    (['curated', 'serving'], 'bridge_skill_implies', 'lifecycle_state', ['published', 'deprecated', 'suppressed']),
    (['curated', 'serving'], 'dim_skill_redirects', 'reason', ['duplicate', 'renamed', 'merged', 'standardised']),
    (['curated', 'serving'], 'tenant_skill_visibility', 'visibility_state', ['enabled', 'hidden']),
    (['curated', 'serving'], 'tenant_capability_visibility', 'visibility_state', ['enabled', 'hidden']),
    (['ontology'], 'dim_skills', 'skill_type', ['hard']),
    (['ontology'], 'dim_skills', 'lifecycle_state', ['published']),
    (['ontology'], 'dim_capabilities', 'lifecycle_state', ['published', 'draft'])
) rules(layers, table_name, column_name, accepted)
