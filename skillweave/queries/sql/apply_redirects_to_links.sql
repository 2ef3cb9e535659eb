SELECT capability_id, coalesce(final_skill_id, skill_id) AS skill_id, max(weight) AS weight, min(source) AS source,
       count(*) AS link_count, count(final_skill_id) AS moved_count
FROM bridge_capability_skills l
LEFT JOIN resolve_redirect_chains ON from_skill_id = skill_id AND status = 'resolved'
WHERE capability_id || l.skill_id IS NOT NULL
GROUP BY 1, 2
