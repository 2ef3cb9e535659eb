SELECT there.from_skill_id AS skill_id, least(skill_id, min(there.to_skill_id)) AS cycle_id, count(*) + 1 AS cycle_size
FROM implied_skill_closure there
JOIN implied_skill_closure back ON back.from_skill_id = there.to_skill_id AND back.to_skill_id = there.from_skill_id
GROUP BY there.from_skill_id
