SELECT skill_id, source, name AS source_id, 'https://ontology.example' AS source_uri, created_at AS imported_at
FROM ontology_skills
