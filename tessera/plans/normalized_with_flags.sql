-- Typed order fields of every active row, plus the batch's customer-mapping flag.
SELECT
    row_id, dataset_id, batch_id, created_at, has_customer_mapping,
    order_date, order_amount, gender, age, region, product_category, customer_id, order_id, order_status,
    coalesce(date_trunc('month', order_date)::DATE, DATE '1900-01-01') AS period_month,
    CASE WHEN age IS NOT NULL THEN CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_bucket
FROM (
    SELECT
        row_id, dataset_id, batch_id, created_at, has_customer_mapping,
        CASE WHEN regexp_full_match(raw_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(raw_order_date AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2100-12-31'
             THEN try_cast(raw_order_date AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(raw_order_amount, '[ \t\n\r\f\v]*-?[0-9]+(\.[0-9]+)?[ \t\n\r\f\v]*')
             THEN try_cast(regexp_extract(raw_order_amount, '-?[0-9]+(\.[0-9]+)?') AS DECIMAL(28, 8)) END AS order_amount,
        nullif(lower(raw_gender), '') AS gender,
        CASE WHEN regexp_full_match(raw_age, '[0-9]+') AND try_cast(raw_age AS INTEGER) BETWEEN 0 AND 100
             THEN try_cast(raw_age AS INTEGER) END AS age,
        CASE WHEN regexp_matches(raw_region, '[A-Za-z\x{4E00}-\x{9FFF}]') THEN raw_region END AS region,
        nullif(raw_product_category, '') AS product_category,
        nullif(raw_customer_id, '') AS customer_id,
        nullif(raw_order_id, '') AS order_id,
        nullif(lower(raw_order_status), '') AS order_status
    FROM raw_field_values
) t
