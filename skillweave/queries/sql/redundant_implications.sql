SELECT from_skill_id, to_skill_id, strength, min(hops) AS detour_hops
FROM live_edges
JOIN implication_paths USING (from_skill_id, to_skill_id)
WHERE hops > 1
GROUP BY ALL
