SELECT slug(element) AS capability_id, skill_id, max(weight) AS weight, 'ontology' AS source
FROM ontology_elements
JOIN ontology_link_lists USING (field_name)
WHERE if(field_name = 'technicalDomains',
         element <> '',
         element IN (SELECT name FROM ontology_records WHERE kind = 'concept'))
GROUP BY ALL
