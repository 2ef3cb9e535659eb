SELECT DISTINCT ON (skill_id) *
FROM skill_inputs
ORDER BY ALL
