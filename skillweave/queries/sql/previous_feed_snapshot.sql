SELECT *
FROM feed_snapshots
WHERE import_batch_id IN (SELECT previous_batch_id FROM feed_batches WHERE is_current)
