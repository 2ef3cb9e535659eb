SELECT * EXCLUDE (input)
FROM winning_skills
