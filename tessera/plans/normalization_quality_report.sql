-- Per batch and mapped read field: raw values present, values parsed, and rejections.
WITH l AS (SELECT * FROM mapping_lookup),
entries AS (
    SELECT r.batch_id, f.system_field, f.source_column, f.present, f.parsed
    FROM raw_field_values r
    JOIN normalized_with_flags n ON n.row_id = r.row_id
    JOIN l ON l.batch_id = r.batch_id,
    LATERAL (VALUES
        (3, l.gender_col, coalesce(r.raw_gender, '') <> '', n.gender IS NOT NULL),
        (5, l.age_col, coalesce(r.raw_age, '') <> '', n.age IS NOT NULL),
        (6, l.customer_id_col, coalesce(r.raw_customer_id, '') <> '', n.customer_id IS NOT NULL),
        (7, l.order_id_col, coalesce(r.raw_order_id, '') <> '', n.order_id IS NOT NULL),
        (8, l.order_date_col, coalesce(r.raw_order_date, '') <> '', n.order_date IS NOT NULL),
        (9, l.order_amount_col, coalesce(r.raw_order_amount, '') <> '', n.order_amount IS NOT NULL),
        (10, l.order_status_col, coalesce(r.raw_order_status, '') <> '', n.order_status IS NOT NULL),
        (11, l.region_col, coalesce(r.raw_region, '') <> '', n.region IS NOT NULL),
        (12, l.product_category_col, coalesce(r.raw_product_category, '') <> '', n.product_category IS NOT NULL)
    ) f(system_field, source_column, present, parsed)
    WHERE f.source_column IS NOT NULL
), mapped AS (
    SELECT l.batch_id, f.system_field, f.source_column
    FROM l JOIN upload_batches b ON b.batch_id = l.batch_id AND b.status IN ('Mapped', 'Succeeded'),
    LATERAL (VALUES
        (3, l.gender_col), (5, l.age_col), (6, l.customer_id_col), (7, l.order_id_col), (8, l.order_date_col),
        (9, l.order_amount_col), (10, l.order_status_col), (11, l.region_col), (12, l.product_category_col)
    ) f(system_field, source_column)
    WHERE f.source_column IS NOT NULL
), counts AS (
    SELECT m.batch_id, m.system_field, m.source_column,
        count(*) FILTER (WHERE e.present) AS raw_present,
        count(*) FILTER (WHERE e.parsed) AS parsed
    FROM mapped m LEFT JOIN entries e USING (batch_id, system_field)
    GROUP BY m.batch_id, m.system_field, m.source_column
), prof AS (
    SELECT batch_id, source_name, min(data_type) AS profiled_type FROM batch_columns GROUP BY batch_id, source_name
)
SELECT c.batch_id, c.system_field::INTEGER AS system_field, c.source_column,
    c.raw_present::BIGINT AS raw_present, c.parsed::BIGINT AS parsed, (c.raw_present - c.parsed)::BIGINT AS rejected,
    p.profiled_type,
    CASE WHEN p.profiled_type = 'number' THEN c.raw_present - c.parsed ELSE 0 END::BIGINT AS typed_number_rejected
FROM counts c LEFT JOIN prof p ON p.batch_id = c.batch_id AND p.source_name = c.source_column
