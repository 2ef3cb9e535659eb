SELECT survivor_id AS capability_id, skill_id, max(weight) AS weight, min(source) AS source,
       count(*) AS holder_count, survivor_id NOT IN list(links.capability_id) AS is_new
FROM bridge_capability_skills links
JOIN capability_duplicate_clusters USING (capability_id)
WHERE skill_id IS NOT NULL
GROUP BY survivor_id, skill_id
