WITH served AS (
    SELECT 'skill' AS kind, skill_id AS entity_id FROM served_skills
    UNION ALL
    SELECT 'capability', capability_id FROM dim_capabilities WHERE lifecycle_state IN ('published', 'deprecated')
)
SELECT tenant_id, kind, count(served.entity_id) AS served_count,
       count(*) FILTER (visibility_state = 'hidden') AS hidden_count, served_count - hidden_count AS visible_count
FROM (SELECT DISTINCT tenant_id, unnest(['skill', 'capability']) AS kind FROM cleaned_overrides)
LEFT JOIN served USING (kind)
LEFT JOIN effective_overrides USING (kind, tenant_id, entity_id)
WHERE tenant_id IS NOT NULL
GROUP BY tenant_id, kind
