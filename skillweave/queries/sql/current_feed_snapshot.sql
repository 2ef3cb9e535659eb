SELECT *
FROM feed_snapshots
WHERE import_batch_id IN (SELECT import_batch_id FROM feed_batches WHERE is_current)
