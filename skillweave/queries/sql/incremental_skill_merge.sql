WITH stored AS (
    SELECT DISTINCT ON (skill_id) *
    FROM (
        FROM skill_inputs WHERE input <> 'feed'
        UNION ALL
        SELECT 'feed', skill_id, name, description, if(type_name = 'Common Skill', 'soft', 'hard'), 'published',
               imported_at, imported_at
        FROM previous_feed_snapshot
    )
    ORDER BY ALL
), matched AS (
    SELECT s AS old_row, t AS new_row,
           CASE WHEN s.input IS NULL THEN 'insert'
                WHEN t.input IS NULL THEN 'delete'
                WHEN [s.name, s.description, s.skill_type, s.lifecycle_state]
                     IS DISTINCT FROM [t.name, t.description, t.skill_type, t.lifecycle_state] THEN 'update'
                ELSE 'keep' END AS merge_action
    FROM stored s
    FULL JOIN winning_skills t ON s.skill_id IS NOT DISTINCT FROM t.skill_id
)
SELECT * EXCLUDE (input)
FROM (
    SELECT old_row.*, merge_action FROM matched WHERE merge_action IN ('keep', 'delete')
    UNION ALL
    SELECT new_row.*, merge_action FROM matched WHERE merge_action = 'insert'
    UNION ALL
    SELECT new_row.* REPLACE (old_row.created_at AS created_at), merge_action FROM matched WHERE merge_action = 'update'
)
