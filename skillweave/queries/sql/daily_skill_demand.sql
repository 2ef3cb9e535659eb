SELECT make_timestamp(epoch_us(observed_at))::DATE AS observed_date, skill_id,
       count(*) FILTER (profile_kind = 'vacancy') AS vacancy_mentions,
       count(*) FILTER (profile_kind <> 'vacancy') AS person_mentions
FROM resolved_mentions
WHERE skill_id IS NOT NULL AND epoch_us(received_at) - epoch_us(observed_at) <= epoch_us(INTERVAL 168 HOUR)
GROUP BY ALL
