SELECT * EXCLUDE (is_loaded)
FROM batch_change_counts
WHERE NOT is_loaded
