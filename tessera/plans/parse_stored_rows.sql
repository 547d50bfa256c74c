SELECT r.row_id, b.dataset_id, r.batch_id, json_transform(r.row_json, '"MAP(VARCHAR, VARCHAR)"') AS "values"
FROM upload_rows r JOIN upload_batches b ON b.batch_id = r.batch_id
