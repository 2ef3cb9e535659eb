SELECT capability_id, name, group_name, lifecycle_state, skill_count,
       (sign(hundredths) * ((2 * abs(hundredths) + weights) // (2 * weights)) * 0.01)::DECIMAL(3, 2) AS avg_weight,
       min_weight, max_weight
FROM dim_capabilities
JOIN (
    SELECT capability_id, count(skill_id) AS skill_count, sum((weight * 100)::BIGINT)::BIGINT AS hundredths,
           count(weight) AS weights, min(weight) AS min_weight, max(weight) AS max_weight
    FROM bridge_capability_skills GROUP BY ALL
) USING (capability_id)
WHERE lifecycle_state = 'draft'
