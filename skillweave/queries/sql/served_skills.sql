SELECT *
FROM dim_skills
WHERE skill_id IS NOT NULL AND lifecycle_state IN ('published', 'deprecated')
