-- Slices of each dataset's newest active batch.
SELECT DISTINCT p.dataset_id, p.batch_id, p.metric_key, p.bucket, p.period
FROM partial_metrics p
JOIN (
    SELECT dataset_id, max(batch_id) AS batch_id FROM upload_batches
    WHERE status IN ('Mapped', 'Succeeded') GROUP BY dataset_id
) n ON n.dataset_id = p.dataset_id AND n.batch_id = p.batch_id
