WITH s AS (
    SELECT dataset_id,
        sum(value) FILTER (WHERE metric_key = 0) AS m0,
        sum(value) FILTER (WHERE metric_key = 1) AS m1,
        sum(value) FILTER (WHERE metric_key = 2) AS m2,
        sum(value) FILTER (WHERE metric_key = 3) AS m3,
        sum(value) FILTER (WHERE metric_key = 4) AS m4,
        sum(value) FILTER (WHERE metric_key = 5) AS m5,
        sum(value) FILTER (WHERE metric_key = 6) AS m6
    FROM owned_finals GROUP BY dataset_id
), k AS (
    SELECT d.dataset_id, d.owner_id,
        coalesce(s.m0, 0)::DECIMAL(20, 4) AS total_revenue,
        round(coalesce(s.m1, 0))::BIGINT AS total_customers,
        round(coalesce(s.m2, 0))::BIGINT AS total_orders,
        coalesce(s.m3, 0)::DECIMAL(20, 4) AS avg_order_value,
        round(coalesce(s.m4, 0))::BIGINT AS new_customers,
        round(coalesce(s.m5, 0))::BIGINT AS returning_customers,
        round(coalesce(s.m6, 0))::BIGINT AS pending_orders
    FROM datasets d LEFT JOIN s ON s.dataset_id = d.dataset_id
    WHERE d.owner_id IS NOT NULL
)
SELECT *, CASE WHEN total_customers > 0 THEN total_customers ELSE total_orders END AS customers_shown FROM k
