WITH RECURSIVE kept AS (
    SELECT DISTINCT ON (from_skill_id) from_skill_id, to_skill_id
    FROM dim_skill_redirects
    WHERE from_skill_id || to_skill_id IS NOT NULL
    ORDER BY created_at DESC NULLS LAST, to_skill_id
), walks(visited, here) AS (
    SELECT [from_skill_id], to_skill_id FROM kept
    UNION ALL
    SELECT list_append(visited, here), to_skill_id
    FROM walks JOIN kept ON from_skill_id = here
    WHERE here NOT IN visited
)
SELECT from_skill_id, here AS final_skill_id, len(visited)::INTEGER AS hops,
       CASE WHEN here IS NULL THEN 'cycle'
            WHEN here IN (SELECT skill_id FROM dim_skills) THEN 'resolved'
            ELSE 'dangling' END AS status
FROM kept
LEFT JOIN (FROM walks ANTI JOIN kept ON from_skill_id = here) ON visited[1] = from_skill_id
