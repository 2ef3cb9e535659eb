SELECT DISTINCT ON (capability_id, source, source_id) *
FROM (FROM curated_capability_sources UNION ALL FROM feed_capability_sources UNION ALL FROM ontology_capability_sources)
ORDER BY imported_at
