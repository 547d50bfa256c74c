SELECT b.batch_id, b.dataset_id, b.total_rows,
       count(r.row_id) AS stored_rows, count(r.row_id) - b.total_rows AS difference
FROM upload_batches b
LEFT JOIN upload_rows r ON r.batch_id = b.batch_id
GROUP BY b.batch_id, b.dataset_id, b.total_rows
