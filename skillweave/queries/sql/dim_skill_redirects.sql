SELECT * REPLACE (fold(from_skill_id) AS from_skill_id, fold(to_skill_id) AS to_skill_id, fold(reason) AS reason)
FROM curated_redirects
