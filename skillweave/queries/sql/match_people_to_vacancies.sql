WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, profile_id) AS size
    FROM profile_skills
    JOIN (
        SELECT tenant_id, profile_id, bool_or(profile_kind = 'vacancy') AS is_vacancy
        FROM resolved_mentions GROUP BY ALL
    ) USING (tenant_id, profile_id)
)
SELECT tenant_id, v.profile_id AS vacancy_id,
       row_number() OVER (PARTITION BY tenant_id, v.profile_id ORDER BY count(*) DESC, p.profile_id)::INTEGER
           AS match_rank,
       p.profile_id AS person_id, count(*) AS shared_skills, v.size AS vacancy_skills, count(*) / v.size AS coverage
FROM held v
JOIN held p USING (tenant_id, skill_id)
WHERE v.is_vacancy AND NOT p.is_vacancy
GROUP BY tenant_id, v.profile_id, p.profile_id, v.size
HAVING count(*) >= 3 AND 2 * count(*) >= v.size
QUALIFY match_rank <= 5
