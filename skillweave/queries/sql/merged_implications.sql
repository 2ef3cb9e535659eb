SELECT * FROM curated_implications
UNION ALL SELECT * FROM ontology_implications
