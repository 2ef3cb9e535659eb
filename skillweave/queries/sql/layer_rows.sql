-- Every row of every checked layer as JSON.
SELECT 'serving' AS layer, table_name, cells FROM serving_rows
UNION ALL SELECT 'merged', table_name, cells FROM serving_rows WHERE table_name <> 'bridge_skill_implies'
UNION ALL SELECT 'merged', 'bridge_skill_implies', to_json(t) FROM merged_implications t
UNION ALL SELECT 'curated', table_name, cells FROM serving_rows WHERE regexp_matches(table_name, 'redirects|tenant')
UNION ALL SELECT 'curated', 'dim_skills', to_json(t) FROM curated_skills t
UNION ALL SELECT 'curated', 'dim_skill_synonyms', to_json(t) FROM cleaned_synonyms t
UNION ALL SELECT 'curated', 'bridge_skill_implies', to_json(t) FROM curated_implications t
UNION ALL SELECT 'curated', 'dim_capabilities', to_json(t) FROM curated_capabilities t
UNION ALL SELECT 'curated', 'bridge_capability_skills', to_json(t) FROM curated_capability_skills t
UNION ALL SELECT 'curated', 'dim_skill_sources', to_json(t) FROM curated_skill_sources t
UNION ALL SELECT 'curated', 'dim_capability_sources', to_json(t) FROM curated_capability_sources t
UNION ALL SELECT 'feed', 'dim_skills', to_json(t) FROM current_feed_skills t
UNION ALL SELECT 'feed', 'dim_skill_synonyms', to_json(t) FROM feed_synonyms t
UNION ALL SELECT 'feed', 'dim_capabilities', to_json(t) FROM feed_capabilities t
UNION ALL SELECT 'feed', 'bridge_capability_skills', to_json(t) FROM feed_capability_skills t
UNION ALL SELECT 'feed', 'dim_skill_sources', to_json(t) FROM feed_skill_sources t
UNION ALL SELECT 'feed', 'dim_capability_sources', to_json(t) FROM feed_capability_sources t
UNION ALL SELECT 'ontology', 'dim_skills', to_json(t) FROM ontology_skills t
UNION ALL SELECT 'ontology', 'dim_skill_synonyms', to_json(t) FROM ontology_synonyms t
UNION ALL SELECT 'ontology', 'bridge_skill_implies', to_json(t) FROM ontology_implications t
UNION ALL SELECT 'ontology', 'dim_capabilities', to_json(t) FROM ontology_capabilities t
UNION ALL SELECT 'ontology', 'bridge_capability_skills', to_json(t) FROM ontology_capability_links t
UNION ALL SELECT 'ontology', 'dim_skill_sources', to_json(t) FROM ontology_skill_sources t
UNION ALL SELECT 'ontology', 'dim_capability_sources', to_json(t) FROM ontology_capability_sources t
