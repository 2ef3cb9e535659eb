SELECT * EXCLUDE (input), input AS winning_input FROM winning_skills
UNION ALL
SELECT proposed_id, min(trim(raw_text, ' ')), NULL, 'hard', 'draft', min(received_at), max(received_at), 'proposed'
FROM (SELECT *, slug(raw_text) AS proposed_id FROM skill_mentions)
ANTI JOIN dim_skills ON skill_id = proposed_id
ANTI JOIN dim_skill_synonyms ON slug(synonym) = proposed_id
WHERE proposed_id <> ''
GROUP BY proposed_id
HAVING count(DISTINCT fold(tenant_id)) >= 3
