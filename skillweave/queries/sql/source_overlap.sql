WITH keys AS (
    SELECT 'skill' AS entity, skill_id AS id, '' AS second_id, input FROM skill_inputs
    UNION ALL SELECT 'capability', capability_id, '', input FROM capability_inputs
    UNION ALL SELECT 'link', capability_id, skill_id, input FROM link_inputs
)
SELECT entity, 'curated' IN inputs AS in_curated, 'feed' IN inputs AS in_feed, 'ontology' IN inputs AS in_ontology,
       count(*) AS key_count
FROM (SELECT entity, list(input) AS inputs FROM keys WHERE id || second_id IS NOT NULL GROUP BY entity, id, second_id)
GROUP BY ALL
