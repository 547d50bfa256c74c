-- Prior finals (without each dataset's newest batch) upserted with recomputed slices of that batch.
WITH newest AS (
    SELECT dataset_id, max(batch_id) AS batch_id FROM upload_batches
    WHERE status IN ('Mapped', 'Succeeded') GROUP BY dataset_id
), prior_partials AS (
    SELECT p.* FROM partial_metrics p
    WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.dataset_id = p.dataset_id AND n.batch_id = p.batch_id)
), pg AS (
    SELECT dataset_id, metric_key, bucket, period, sum(sum_value) AS s, sum(count_value) AS c
    FROM prior_partials GROUP BY dataset_id, metric_key, bucket, period
), pt AS (
    SELECT dataset_id, metric_key, sum(count_value) AS total
    FROM prior_partials WHERE metric_key IN (10, 12) GROUP BY dataset_id, metric_key
), prior AS (
    SELECT * FROM (
        SELECT pg.dataset_id, pg.metric_key, pg.bucket, pg.period,
            CASE
                WHEN pg.metric_key IN (0, 9) THEN round(pg.s, 4)::DECIMAL(20, 4)
                WHEN pg.metric_key IN (1, 2, 6, 8, 11) THEN pg.c::DECIMAL(20, 4)
                WHEN pg.metric_key = 3 AND pg.c > 0 THEN
                    (sign((pg.s * 10000)::HUGEINT) * ((abs((pg.s * 10000)::HUGEINT) * 2 + pg.c) // (2 * pg.c)))::DECIMAL(24, 0) * 0.0001
                WHEN pg.metric_key IN (10, 12) AND pt.total > 0 THEN
                    ((pg.c::HUGEINT * 20000 + pt.total) // (2 * pt.total))::DECIMAL(24, 0) * 0.0001
            END::DECIMAL(20, 4) AS value
        FROM pg LEFT JOIN pt ON pt.dataset_id = pg.dataset_id AND pt.metric_key = pg.metric_key
    ) WHERE value IS NOT NULL
), slices AS (
    SELECT DISTINCT p.dataset_id, p.metric_key, p.bucket, p.period
    FROM partial_metrics p JOIN newest n ON n.dataset_id = p.dataset_id AND n.batch_id = p.batch_id
), sg AS (
    SELECT s.dataset_id, s.metric_key, s.bucket, s.period, sum(p.sum_value) AS s, sum(p.count_value) AS c
    FROM slices s JOIN partial_metrics p
      ON p.dataset_id = s.dataset_id AND p.metric_key = s.metric_key
     AND p.bucket IS NOT DISTINCT FROM s.bucket AND p.period = s.period
    GROUP BY s.dataset_id, s.metric_key, s.bucket, s.period
), st AS (
    SELECT dataset_id, metric_key, period, sum(c) AS total FROM sg
    WHERE metric_key IN (10, 12) GROUP BY dataset_id, metric_key, period
), fresh AS (
    SELECT * FROM (
        SELECT sg.dataset_id, sg.metric_key, sg.bucket, sg.period,
            CASE
                WHEN sg.metric_key IN (0, 8, 9) THEN round(sg.s, 4)::DECIMAL(20, 4)
                WHEN sg.metric_key IN (1, 2, 6, 11) THEN sg.c::DECIMAL(20, 4)
                WHEN sg.metric_key = 3 AND sg.c > 0 THEN
                    (sign((sg.s * 10000)::HUGEINT) * ((abs((sg.s * 10000)::HUGEINT) * 2 + sg.c) // (2 * sg.c)))::DECIMAL(24, 0) * 0.0001
                WHEN sg.metric_key IN (10, 12) AND st.total > 0 THEN
                    ((sg.c::HUGEINT * 20000 + st.total) // (2 * st.total))::DECIMAL(24, 0) * 0.0001
            END::DECIMAL(20, 4) AS value
        FROM sg LEFT JOIN st ON st.dataset_id = sg.dataset_id AND st.metric_key = sg.metric_key AND st.period = sg.period
    ) WHERE value IS NOT NULL
)
SELECT * FROM prior p
WHERE NOT EXISTS (
    SELECT 1 FROM slices s WHERE s.dataset_id = p.dataset_id AND s.metric_key = p.metric_key
      AND s.bucket IS NOT DISTINCT FROM p.bucket AND s.period = p.period)
UNION ALL
SELECT * FROM fresh
