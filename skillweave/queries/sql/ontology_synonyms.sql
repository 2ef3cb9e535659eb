SELECT skill_id, synonym, max(is_name) AS is_preferred, 'ontology' AS source
FROM (
    SELECT slug(name) AS skill_id, fold(name) AS synonym, true AS is_name FROM ontology_records WHERE kind = 'skill'
    UNION ALL
    SELECT skill_id, lower(element), false FROM ontology_elements WHERE field_name = 'synonyms' AND element <> ''
)
GROUP BY ALL
