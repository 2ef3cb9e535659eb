SELECT 'curated' AS input, * FROM curated_capability_skills
UNION ALL SELECT 'feed', * FROM feed_capability_skills
UNION ALL SELECT 'ontology', * FROM ontology_capability_links
