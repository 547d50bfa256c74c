SELECT *, coalesce(newest_row > newest_batch_update, false) AS lagging
FROM (
    SELECT d.dataset_id,
           (SELECT max(b.updated_at) FROM upload_batches b WHERE b.dataset_id = d.dataset_id) AS newest_batch_update,
           (SELECT max(r.created_at) FROM upload_rows r JOIN upload_batches b ON b.batch_id = r.batch_id
            WHERE b.dataset_id = d.dataset_id) AS newest_row
    FROM datasets d
)
