SELECT *,
       'feed_' || version_label || strftime(make_timestamp(epoch_us(received_at)), '_%Y%m%d%H%M%S') AS import_batch_id
FROM export_elements
ANTI JOIN feed_export_violations USING (version_label)
