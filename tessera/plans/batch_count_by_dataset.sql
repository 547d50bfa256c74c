SELECT d.dataset_id,
    count(b.batch_id)::BIGINT AS total,
    count(b.batch_id) FILTER (WHERE b.status = 'Pending')::BIGINT AS pending,
    count(b.batch_id) FILTER (WHERE b.status = 'Mapped')::BIGINT AS mapped,
    count(b.batch_id) FILTER (WHERE b.status = 'Processing')::BIGINT AS processing,
    count(b.batch_id) FILTER (WHERE b.status = 'Succeeded')::BIGINT AS succeeded,
    count(b.batch_id) FILTER (WHERE b.status = 'Failed')::BIGINT AS failed
FROM datasets d LEFT JOIN upload_batches b ON b.dataset_id = d.dataset_id
GROUP BY d.dataset_id
