-- Older stage one over dated legacy rows only.
WITH d AS (SELECT * FROM normalize_rows_legacy WHERE period_month IS NOT NULL)
SELECT dataset_id, batch_id, 0 AS metric_key, NULL::VARCHAR AS bucket, period_month AS period,
       round(sum(order_amount), 4)::DECIMAL(20, 4) AS sum_value, NULL::BIGINT AS count_value
FROM d WHERE order_amount IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 9, NULL, period_month, round(sum(order_amount), 4)::DECIMAL(20, 4), NULL
FROM d WHERE order_amount IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 3, NULL, period_month, round(sum(order_amount), 4)::DECIMAL(20, 4), count(order_id)
FROM d WHERE order_amount IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 2, NULL, period_month, NULL, count(*)
FROM d GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 1, NULL, period_month, NULL, count(DISTINCT customer_id)
FROM d WHERE customer_id IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 6, NULL, period_month, NULL, count(*)
FROM d WHERE order_status = 'pending' GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 8, product_category, period_month, round(sum(order_amount), 4)::DECIMAL(20, 4), NULL
FROM d WHERE product_category IS NOT NULL AND order_amount IS NOT NULL GROUP BY dataset_id, batch_id, product_category, period_month
UNION ALL
SELECT dataset_id, batch_id, 10, region, period_month, NULL, count(*)
FROM d WHERE region IS NOT NULL GROUP BY dataset_id, batch_id, region, period_month
UNION ALL
SELECT dataset_id, batch_id, 11, age_bucket, period_month, NULL, count(*)
FROM d WHERE age_bucket IS NOT NULL GROUP BY dataset_id, batch_id, age_bucket, period_month
UNION ALL
SELECT dataset_id, batch_id, 12, gender, period_month, NULL, count(*)
FROM d WHERE gender IS NOT NULL GROUP BY dataset_id, batch_id, gender, period_month
