SELECT tenant_id, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month, count(*) AS mention_count,
       count(skill_id) AS resolved_count, count(*) FILTER (candidate_count > 1) AS ambiguous_count,
       count(*) FILTER (skill_id <> matched_skill_id) AS redirected_count, count(skill_id) / count(*) AS resolved_share
FROM resolved_mentions
WHERE term <> ''
GROUP BY ALL
