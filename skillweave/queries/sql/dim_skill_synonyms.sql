SELECT DISTINCT ON (skill_id, synonym) * EXCLUDE (place)
FROM (
    SELECT 1 AS place, * FROM cleaned_synonyms
    UNION ALL SELECT 2, * FROM feed_synonyms
    UNION ALL SELECT 3, * FROM ontology_synonyms
)
ORDER BY place, is_preferred, source
