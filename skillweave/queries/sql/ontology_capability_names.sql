-- The domains and concepts, before those with one slug are merged.
SELECT element AS name, true AS is_domain, 'Technical Domains' AS group_name, min(imported_at) AS imported_at
FROM ontology_elements
WHERE field_name = 'technicalDomains' AND element <> ''
GROUP BY element
UNION ALL
SELECT name, false, coalesce(array_to_string(payload ->> '$.category[*]', ' | '), ''), imported_at
FROM ontology_records
WHERE kind = 'concept'
