WITH claims AS (
    SELECT source, source_id, skill_id AS claimed FROM curated_skill_sources
    UNION SELECT 'feed', source_id, skill_id FROM feed_snapshots
    UNION SELECT 'ontology', name, slug(name) FROM ontology_records WHERE kind = 'skill'
)
SELECT source, source_id, count(DISTINCT s.skill_id) AS candidate_count,
       CASE candidate_count WHEN 0 THEN 'unknown' WHEN 1 THEN 'mapped' ELSE 'ambiguous' END AS status,
       if(candidate_count = 1, min(s.skill_id), NULL) AS skill_id,
       if(candidate_count = 1, min(s.lifecycle_state), NULL) AS lifecycle_state,
       if(candidate_count = 1, NOT bool_or(claimed = s.skill_id), NULL) AS is_redirected
FROM claims
LEFT JOIN resolve_redirect_chains r ON r.from_skill_id = claimed AND r.status = 'resolved'
LEFT JOIN dim_skills s ON s.skill_id = coalesce(r.final_skill_id, claimed)
WHERE source || source_id || claimed IS NOT NULL
GROUP BY source, source_id
