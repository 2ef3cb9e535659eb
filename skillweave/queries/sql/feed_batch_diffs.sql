SELECT * EXCLUDE (is_loaded)
FROM batch_change_counts
WHERE is_loaded
