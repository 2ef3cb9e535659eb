SELECT change_type, count(source_id) AS cnt
FROM feed_version_diff
GROUP BY ALL
