SELECT skill_id, loser.input AS losing_input, column_name, winner.input AS winning_input,
       to_json(winner) ->> column_name AS winning_value, to_json(loser) ->> column_name AS losing_value
FROM (SELECT DISTINCT ON (input, skill_id) * FROM skill_inputs ORDER BY ALL) loser
JOIN winning_skills winner USING (skill_id),
unnest(['name', 'description', 'skill_type', 'lifecycle_state']) names(column_name)
WHERE losing_value IS NOT NULL AND losing_value IS DISTINCT FROM winning_value
