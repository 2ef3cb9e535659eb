SELECT from_skill_id, to_skill_id, max(strength) AS strength
FROM bridge_skill_implies
WHERE lifecycle_state = 'published' AND strength > 0 AND strength <= 1 AND from_skill_id <> to_skill_id
GROUP BY ALL
