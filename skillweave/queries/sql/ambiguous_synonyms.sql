SELECT *
FROM term_meanings
WHERE skill_count > 1
