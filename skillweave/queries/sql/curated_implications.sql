SELECT * REPLACE (fold(from_skill_id) AS from_skill_id, fold(to_skill_id) AS to_skill_id,
                  fold(source) AS source, fold(lifecycle_state) AS lifecycle_state)
FROM curated_implies
