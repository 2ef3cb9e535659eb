SELECT skill_id, period, count(DISTINCT (tenant_id, profile_id)) AS profiles, count(DISTINCT tenant_id) AS tenants
FROM resolved_mentions, unnest([strftime(make_timestamp(epoch_us(received_at)), '%Y-%m'), 'all']) periods(period)
WHERE skill_id IS NOT NULL
GROUP BY ALL
