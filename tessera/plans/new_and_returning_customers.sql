WITH r AS (
    SELECT DISTINCT dataset_id, customer_id, period_month
    FROM normalized_with_flags
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
      AND dataset_id IN (SELECT dataset_id FROM datasets WHERE owner_id IS NOT NULL)
), f AS (
    SELECT dataset_id, customer_id, min(period_month) AS first_month FROM r GROUP BY dataset_id, customer_id
)
SELECT r.dataset_id, r.period_month AS period,
    count(*) FILTER (WHERE f.first_month = r.period_month)::BIGINT AS new_customers,
    count(*) FILTER (WHERE f.first_month < r.period_month)::BIGINT AS returning_customers
FROM r JOIN f USING (dataset_id, customer_id)
GROUP BY r.dataset_id, r.period_month
