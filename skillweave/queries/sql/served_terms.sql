SELECT fold(synonym) AS term, skill_id, coalesce(bool_or(is_preferred), false) AS is_preferred
FROM dim_skill_synonyms
SEMI JOIN served_skills USING (skill_id)
WHERE term <> ''
GROUP BY ALL
