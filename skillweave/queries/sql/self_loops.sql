SELECT table_name, cells ->> 'from_skill_id' AS from_skill_id, cells ->> 'to_skill_id' AS to_skill_id
FROM serving_rows
WHERE from_skill_id = to_skill_id
