-- Default window: 12 months up to 2024-12, i.e. from 2024-01-01 on.
SELECT dataset_id, period, sum(value)::DECIMAL(20, 4) AS revenue
FROM owned_finals
WHERE metric_key = 9 AND period IS NOT NULL AND period >= DATE '2024-01-01'
GROUP BY dataset_id, period
ORDER BY dataset_id, period
