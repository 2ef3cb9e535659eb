SELECT DISTINCT ON (capability_id)
       slug(name) AS capability_id, name, NULL::VARCHAR AS description, group_name,
       if(is_domain, 'published', 'draft') AS lifecycle_state,
       imported_at AS created_at, imported_at AS updated_at, 'ontology' AS source
FROM ontology_capability_names
ORDER BY is_domain DESC, name
