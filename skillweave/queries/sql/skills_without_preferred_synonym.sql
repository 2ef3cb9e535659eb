SELECT skill_id, name
FROM dim_skills
ANTI JOIN (FROM dim_skill_synonyms WHERE is_preferred) USING (skill_id)
WHERE lifecycle_state IN ('published', 'deprecated')
