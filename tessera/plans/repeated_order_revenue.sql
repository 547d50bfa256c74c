-- Monthly revenue as counted, and with each order taken from the newest batch that holds it.
WITH uploads AS (
    SELECT batch_id, max(created_at) AS batch_created_at FROM upload_batches GROUP BY batch_id
), flagged AS (
    SELECT n.dataset_id, n.period_month, n.order_amount,
           n.order_id IS NOT NULL AND n.batch_id <> first_value(n.batch_id) OVER (
               PARTITION BY n.dataset_id, n.order_id ORDER BY u.batch_created_at DESC, n.batch_id DESC
           ) AS superseded
    FROM normalized_with_flags n JOIN uploads u ON u.batch_id = n.batch_id
)
SELECT dataset_id, period_month AS period,
       round(coalesce(sum(order_amount), 0), 4)::DECIMAL(20, 4) AS revenue_counted,
       round(coalesce(sum(order_amount) FILTER (NOT superseded), 0), 4)::DECIMAL(20, 4) AS revenue_once,
       count(*) FILTER (superseded) AS superseded_rows
FROM flagged GROUP BY ALL HAVING count(*) FILTER (superseded) > 0
