-- The batch that is current now and the waiting ones that will be promoted, each with the one before it.
SELECT import_batch_id, lag(import_batch_id) OVER in_order AS previous_batch_id,
       lead(import_batch_id) OVER in_order IS NULL AS is_last
FROM (
    SELECT DISTINCT import_batch_id, received_at, version_label FROM accepted_elements WHERE set_current
    UNION ALL SELECT import_batch_id, NULL, NULL FROM feed_batches WHERE is_current
)
WINDOW in_order AS (ORDER BY received_at NULLS FIRST, version_label)
