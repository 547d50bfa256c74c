-- Stage two: merge partials per dataset; averages and shares rounded half away from zero exactly.
WITH g AS (
    SELECT dataset_id, metric_key, bucket, period, sum(sum_value) AS s, sum(count_value) AS c
    FROM partial_metrics GROUP BY dataset_id, metric_key, bucket, period
), t AS (
    SELECT dataset_id, metric_key, sum(count_value) AS total
    FROM partial_metrics WHERE metric_key IN (10, 12) GROUP BY dataset_id, metric_key
), v AS (
    SELECT g.dataset_id, g.metric_key, g.bucket, g.period,
        CASE
            WHEN g.metric_key IN (0, 9) THEN round(g.s, 4)::DECIMAL(20, 4)
            WHEN g.metric_key IN (1, 2, 6, 8, 11) THEN g.c::DECIMAL(20, 4)
            WHEN g.metric_key = 3 AND g.c > 0 THEN
                (sign((g.s * 10000)::HUGEINT) * ((abs((g.s * 10000)::HUGEINT) * 2 + g.c) // (2 * g.c)))::DECIMAL(24, 0) * 0.0001
            WHEN g.metric_key IN (10, 12) AND t.total > 0 THEN
                ((g.c::HUGEINT * 20000 + t.total) // (2 * t.total))::DECIMAL(24, 0) * 0.0001
        END::DECIMAL(20, 4) AS value
    FROM g LEFT JOIN t ON t.dataset_id = g.dataset_id AND t.metric_key = g.metric_key
)
SELECT * FROM v WHERE value IS NOT NULL
