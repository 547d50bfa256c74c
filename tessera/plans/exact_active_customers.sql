WITH bought AS (
    SELECT DISTINCT dataset_id, customer_id, period_month AS month FROM normalized_with_flags
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT m.dataset_id, m.month AS period, count(DISTINCT b.customer_id) AS active_customers
FROM (SELECT DISTINCT dataset_id, month FROM bought) m
JOIN bought b ON b.dataset_id = m.dataset_id AND b.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.dataset_id, m.month
