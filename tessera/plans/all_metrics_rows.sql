-- Defaults: trend from 2024-01-01 (12 months to 2024-12-31); new/returning since 2024-11-30.
WITH owned AS (SELECT dataset_id FROM datasets WHERE owner_id IS NOT NULL),
scalars AS (
    SELECT o.dataset_id, m.metric, m.metric_key
    FROM owned o, (VALUES ('TotalRevenue', 0), ('TotalCustomers', 1), ('TotalOrders', 2), ('AvgOrderValue', 3),
                          ('PendingOrders', 6), ('NewCustomers', 4), ('ReturningCustomers', 5)) m(metric, metric_key)
),
scalar_rows AS (
    SELECT s.dataset_id, s.metric, NULL::VARCHAR AS bucket, NULL::DATE AS period,
           coalesce(sum(f.value), 0)::DECIMAL(20, 4) AS value
    FROM scalars s
    LEFT JOIN owned_finals f ON f.dataset_id = s.dataset_id AND f.metric_key = s.metric_key
         AND (s.metric_key NOT IN (4, 5) OR f.period >= DATE '2024-11-30')
    GROUP BY s.dataset_id, s.metric
),
trend AS (
    SELECT dataset_id, 'MonthlyRevenueTrend' AS metric, NULL::VARCHAR AS bucket, period, sum(value)::DECIMAL(20, 4) AS value
    FROM owned_finals WHERE metric_key = 9 AND period IS NOT NULL AND period >= DATE '2024-01-01'
    GROUP BY dataset_id, period
),
buckets AS (
    SELECT dataset_id,
        CASE metric_key WHEN 10 THEN 'RegionDistribution' WHEN 8 THEN 'ProductCategorySales'
                        WHEN 11 THEN 'AgeDistribution' ELSE 'GenderShare' END AS metric,
        bucket, NULL::DATE AS period, sum(value)::DECIMAL(20, 4) AS value
    FROM owned_finals WHERE metric_key IN (8, 10, 11, 12) AND bucket IS NOT NULL
    GROUP BY dataset_id, metric_key, bucket
)
SELECT * FROM scalar_rows
UNION ALL SELECT * FROM trend
UNION ALL SELECT * FROM buckets
ORDER BY dataset_id, metric, period NULLS FIRST, bucket NULLS FIRST
