SELECT capability_id, skill_id, max(weight) AS weight, min(source) AS source,
       count(*) FILTER (input = 'curated') AS curated_rows
FROM link_inputs
GROUP BY ALL
