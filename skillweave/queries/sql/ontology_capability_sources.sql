SELECT DISTINCT ON (capability_id) slug(name) AS capability_id, 'ontology' AS source, name AS source_id, imported_at
FROM ontology_capability_names
ORDER BY name, imported_at
