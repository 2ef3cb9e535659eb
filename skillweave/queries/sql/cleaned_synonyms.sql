SELECT * REPLACE (fold(skill_id) AS skill_id, fold(synonym) AS synonym, fold(source) AS source)
FROM curated_synonyms
