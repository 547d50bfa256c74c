WITH a AS (
    SELECT dataset_id,
        round(coalesce(sum(order_amount), 0), 4) AS revenue,
        count(order_amount) AS amounts,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT order_id) AS orders,
        count(*) FILTER (WHERE order_status = 'pending') AS pending_rows
    FROM normalized_with_flags
    WHERE dataset_id IN (SELECT dataset_id FROM datasets WHERE owner_id IS NOT NULL)
    GROUP BY dataset_id
)
SELECT dataset_id,
    revenue::DECIMAL(20, 4) AS revenue,
    customers::BIGINT AS customers,
    orders::BIGINT AS orders,
    CASE WHEN amounts > 0 THEN
        (sign((revenue * 10000)::HUGEINT) * ((abs((revenue * 10000)::HUGEINT) * 2 + amounts) // (2 * amounts)))::DECIMAL(24, 0) * 0.0001
    END::DECIMAL(20, 4) AS avg_amount,
    pending_rows::BIGINT AS pending_rows
FROM a
