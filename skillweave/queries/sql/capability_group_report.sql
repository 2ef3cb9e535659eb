SELECT CASE grouping(group_name, lifecycle_state) WHEN 0 THEN 'state' WHEN 1 THEN 'group' ELSE 'total' END
           AS report_level,
       group_name, lifecycle_state, count(DISTINCT capability_id) AS capability_count,
       count(*) FILTER (skill_id IS NULL) AS empty_count, count(skill_id) AS link_count,
       count(DISTINCT skill_id) AS skill_count
FROM capability_members
GROUP BY ROLLUP (group_name, lifecycle_state)
