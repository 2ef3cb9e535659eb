SELECT import_batch_id, previous_batch_id,
       (SELECT count(*) FROM feed_snapshots s WHERE s.import_batch_id = b.import_batch_id) AS skill_count,
       (SELECT count(*) FROM feed_snapshots s WHERE s.import_batch_id = b.previous_batch_id) AS previous_skill_count
FROM feed_batches b
WHERE is_current
