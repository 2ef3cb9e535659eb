SELECT scope, slug(name) AS slug, count(*) AS member_count, count(DISTINCT name) AS name_count,
       min(name) AS min_name, max(name) AS max_name
FROM (
    SELECT 'feed_skill' AS scope, name, source_id AS member FROM current_feed_snapshot
    UNION SELECT 'feed_subcategory', name, source_id FROM feed_capabilities WHERE name IS NOT NULL
    UNION SELECT 'ontology_skill', name, name FROM ontology_records WHERE kind = 'skill'
    UNION SELECT 'ontology_capability', name, name FROM ontology_capability_names
)
GROUP BY ALL
HAVING member_count > 1
