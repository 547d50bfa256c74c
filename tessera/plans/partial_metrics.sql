-- Stage one, one branch per metric.
SELECT dataset_id, batch_id, 0 AS metric_key, NULL::VARCHAR AS bucket, period_month AS period,
       round(sum(order_amount), 4)::DECIMAL(20, 4) AS sum_value, NULL::BIGINT AS count_value
FROM normalized_with_flags WHERE order_amount IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 9, NULL, period_month, round(sum(order_amount), 4)::DECIMAL(20, 4), NULL
FROM normalized_with_flags WHERE order_amount IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 3, NULL, period_month, round(sum(order_amount), 4)::DECIMAL(20, 4), count(order_amount)
FROM normalized_with_flags WHERE order_amount IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 2, NULL, period_month, NULL, count(DISTINCT order_id)
FROM normalized_with_flags WHERE order_id IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 1, NULL, period_month, NULL,
       CASE WHEN bool_or(has_customer_mapping) THEN count(DISTINCT customer_id) ELSE count(*) END
FROM normalized_with_flags WHERE customer_id IS NOT NULL GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 6, NULL, period_month, NULL, count(*)
FROM normalized_with_flags WHERE order_status = 'pending' GROUP BY dataset_id, batch_id, period_month
UNION ALL
SELECT dataset_id, batch_id, 8, product_category, period_month, NULL, count(*)
FROM normalized_with_flags WHERE product_category IS NOT NULL GROUP BY dataset_id, batch_id, product_category, period_month
UNION ALL
SELECT dataset_id, batch_id, 10, region, DATE '1900-01-01', NULL,
       CASE WHEN bool_or(has_customer_mapping) THEN count(DISTINCT customer_id) ELSE count(*) END
FROM normalized_with_flags WHERE region IS NOT NULL GROUP BY dataset_id, batch_id, region
UNION ALL
SELECT dataset_id, batch_id, 11, age_bucket, DATE '1900-01-01', NULL,
       CASE WHEN bool_or(has_customer_mapping) THEN count(DISTINCT customer_id) ELSE count(*) END
FROM normalized_with_flags WHERE age_bucket IS NOT NULL GROUP BY dataset_id, batch_id, age_bucket
UNION ALL
SELECT dataset_id, batch_id, 12, gender, DATE '1900-01-01', NULL,
       CASE WHEN bool_or(has_customer_mapping) THEN count(DISTINCT customer_id) ELSE count(*) END
FROM normalized_with_flags WHERE gender IS NOT NULL GROUP BY dataset_id, batch_id, gender
