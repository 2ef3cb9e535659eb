-- Every path that visits no skill twice.
WITH RECURSIVE paths(visited, confidence) AS (
    SELECT [from_skill_id, to_skill_id], strength::DOUBLE FROM live_edges
    UNION ALL
    SELECT list_append(visited, to_skill_id), confidence * strength
    FROM paths JOIN live_edges ON from_skill_id = visited[-1]
    WHERE to_skill_id NOT IN visited
)
SELECT visited[1] AS from_skill_id, visited[-1] AS to_skill_id, (len(visited) - 1)::INTEGER AS hops, confidence
FROM paths
