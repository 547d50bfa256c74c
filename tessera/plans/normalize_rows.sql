SELECT row_id, dataset_id, batch_id, order_date, order_amount, gender, age, region, product_category,
       customer_id, order_id, order_status, period_month, age_bucket
FROM normalized_with_flags
