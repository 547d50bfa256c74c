-- Key-9 revenue per dataset and month over all active rows versus on-time rows only.
WITH flagged AS (
    SELECT n.*, coalesce(n.created_at > b.updated_at, false) AS is_late
    FROM normalized_with_flags n JOIN upload_batches b ON b.batch_id = n.batch_id
), all_rev AS (
    SELECT dataset_id, period_month AS period, sum(s) AS revenue FROM (
        SELECT dataset_id, batch_id, period_month, round(sum(order_amount), 4) AS s
        FROM flagged WHERE order_amount IS NOT NULL GROUP BY dataset_id, batch_id, period_month
    ) GROUP BY dataset_id, period_month
), on_time_rev AS (
    SELECT dataset_id, period_month AS period, sum(s) AS revenue FROM (
        SELECT dataset_id, batch_id, period_month, round(sum(order_amount), 4) AS s
        FROM flagged WHERE order_amount IS NOT NULL AND NOT is_late GROUP BY dataset_id, batch_id, period_month
    ) GROUP BY dataset_id, period_month
), late AS (
    SELECT dataset_id, period_month AS period, count(*) AS late_rows FROM flagged WHERE is_late GROUP BY dataset_id, period_month
), both_rev AS (
    SELECT coalesce(a.dataset_id, o.dataset_id) AS dataset_id, coalesce(a.period, o.period) AS period,
           coalesce(o.revenue, 0)::DECIMAL(20, 4) AS revenue_on_time, coalesce(a.revenue, 0)::DECIMAL(20, 4) AS revenue_all
    FROM all_rev a FULL JOIN on_time_rev o ON o.dataset_id = a.dataset_id AND o.period = a.period
)
SELECT b.dataset_id, b.period, b.revenue_on_time, b.revenue_all, coalesce(l.late_rows, 0)::BIGINT AS late_rows
FROM both_rev b LEFT JOIN late l ON l.dataset_id = b.dataset_id AND l.period = b.period
WHERE b.revenue_on_time <> b.revenue_all
