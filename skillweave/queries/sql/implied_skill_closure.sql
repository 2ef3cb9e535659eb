SELECT from_skill_id, to_skill_id, min(hops) AS hops, max(confidence) AS confidence
FROM implication_paths
GROUP BY ALL
