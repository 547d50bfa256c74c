-- Older rules: padded unbounded ages, unbounded dates, regions as stored, undated rows keep a null month.
SELECT
    row_id, dataset_id, batch_id, order_date, order_amount, gender, age, region, product_category,
    customer_id, order_id, order_status,
    date_trunc('month', order_date)::DATE AS period_month,
    CASE WHEN age IS NOT NULL THEN CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_bucket
FROM (
    SELECT
        row_id, dataset_id, batch_id,
        CASE WHEN regexp_full_match(raw_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(raw_order_date AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(raw_order_amount, '[ \t\n\r\f\v]*-?[0-9]+(\.[0-9]+)?[ \t\n\r\f\v]*')
             THEN try_cast(regexp_extract(raw_order_amount, '-?[0-9]+(\.[0-9]+)?') AS DECIMAL(28, 8)) END AS order_amount,
        nullif(lower(raw_gender), '') AS gender,
        CASE WHEN regexp_full_match(trim(raw_age, ' '), '[0-9]+') THEN try_cast(trim(raw_age, ' ') AS INTEGER) END AS age,
        nullif(raw_region, '') AS region,
        nullif(raw_product_category, '') AS product_category,
        nullif(raw_customer_id, '') AS customer_id,
        nullif(raw_order_id, '') AS order_id,
        nullif(lower(raw_order_status), '') AS order_status
    FROM raw_field_values
) t
