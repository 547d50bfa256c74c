-- Rows of active batches with the raw text under each mapped column (exact key match).
SELECT
    r.row_id,
    b.dataset_id,
    r.batch_id,
    r.created_at,
    coalesce(l.has_customer_mapping, false) AS has_customer_mapping,
    CASE WHEN l.gender_col IS NOT NULL THEN r.v[l.gender_col] END AS raw_gender,
    CASE WHEN l.age_col IS NOT NULL THEN r.v[l.age_col] END AS raw_age,
    CASE WHEN l.customer_id_col IS NOT NULL THEN r.v[l.customer_id_col] END AS raw_customer_id,
    CASE WHEN l.order_id_col IS NOT NULL THEN r.v[l.order_id_col] END AS raw_order_id,
    CASE WHEN l.order_date_col IS NOT NULL THEN r.v[l.order_date_col] END AS raw_order_date,
    CASE WHEN l.order_amount_col IS NOT NULL THEN r.v[l.order_amount_col] END AS raw_order_amount,
    CASE WHEN l.order_status_col IS NOT NULL THEN r.v[l.order_status_col] END AS raw_order_status,
    CASE WHEN l.region_col IS NOT NULL THEN r.v[l.region_col] END AS raw_region,
    CASE WHEN l.product_category_col IS NOT NULL THEN r.v[l.product_category_col] END AS raw_product_category
FROM (
    SELECT row_id, batch_id, created_at, json_transform(row_json, '"MAP(VARCHAR, VARCHAR)"') AS v
    FROM upload_rows
) r
JOIN upload_batches b ON b.batch_id = r.batch_id AND b.status IN ('Mapped', 'Succeeded')
LEFT JOIN mapping_lookup l ON l.batch_id = r.batch_id
