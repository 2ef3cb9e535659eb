SELECT term, count(*) AS skill_count, count(*) FILTER (is_preferred) AS preferred_count,
       first(skill_id ORDER BY is_preferred DESC, skill_id) AS chosen_skill_id
FROM served_terms
GROUP BY term
