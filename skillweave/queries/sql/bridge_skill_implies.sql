SELECT *
FROM merged_implications
WHERE from_skill_id IN (SELECT skill_id FROM dim_skills) AND to_skill_id IN (SELECT skill_id FROM dim_skills)
