SELECT * REPLACE (fold(capability_id) AS capability_id, fold(skill_id) AS skill_id, fold(source) AS source)
FROM curated_links
