SELECT term, count(*) AS mention_count, count(DISTINCT tenant_id) AS tenant_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM resolved_mentions
WHERE candidate_count = 0 AND term <> ''
GROUP BY term
