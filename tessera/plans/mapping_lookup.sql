-- Per batch, the smallest source column mapped to each read field, and whether a customer id is mapped.
SELECT
    batch_id,
    min(source_column) FILTER (WHERE system_field = 3) AS gender_col,
    min(source_column) FILTER (WHERE system_field = 5) AS age_col,
    min(source_column) FILTER (WHERE system_field = 6) AS customer_id_col,
    min(source_column) FILTER (WHERE system_field = 7) AS order_id_col,
    min(source_column) FILTER (WHERE system_field = 8) AS order_date_col,
    min(source_column) FILTER (WHERE system_field = 9) AS order_amount_col,
    min(source_column) FILTER (WHERE system_field = 10) AS order_status_col,
    min(source_column) FILTER (WHERE system_field = 11) AS region_col,
    min(source_column) FILTER (WHERE system_field = 12) AS product_category_col,
    bool_or(system_field = 6) AS has_customer_mapping
FROM column_mappings
GROUP BY batch_id
