SELECT skill_id AS from_skill_id, slug(element) AS to_skill_id, max(strength) AS strength, 'ontology' AS source,
       'published' AS lifecycle_state, min(imported_at) AS created_at, min(imported_at) AS updated_at
FROM ontology_elements
JOIN (VALUES ('impliesKnowingSkills', 0.90), ('supportedProgrammingLanguages', 0.95)) lists(field_name, strength)
    USING (field_name)
WHERE slug(element) <> skill_id
GROUP BY ALL
