SELECT DISTINCT ON (skill_id, source) *
FROM (FROM curated_skill_sources UNION ALL FROM feed_skill_sources UNION ALL FROM ontology_skill_sources)
ORDER BY imported_at, source_id, source_uri
