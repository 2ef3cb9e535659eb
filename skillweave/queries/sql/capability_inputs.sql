SELECT 'curated' AS input, * FROM curated_capabilities
UNION ALL SELECT 'feed', * EXCLUDE (source, source_id) FROM feed_capabilities
UNION ALL SELECT 'ontology', * EXCLUDE (source) FROM ontology_capabilities
