WITH entries AS (
    SELECT *, lag(status) OVER (PARTITION BY batch_id ORDER BY changed_at, event_id) IS DISTINCT FROM status AS begins
    FROM batch_status_log
), steps AS (
    SELECT *, (sum(begins::int) OVER (PARTITION BY batch_id ORDER BY changed_at, event_id))::int AS step FROM entries
), intervals AS (
    SELECT batch_id, step, any_value(status) AS status, min(changed_at) AS valid_from, count(*) AS entries
    FROM steps GROUP BY batch_id, step
), bounded AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY batch_id ORDER BY step) AS valid_to FROM intervals
)
SELECT batch_id, step, status, valid_from, valid_to, entries,
       (SELECT count(*) FROM upload_rows r WHERE r.batch_id = b.batch_id AND r.created_at >= b.valid_from
        AND (b.valid_to IS NULL OR r.created_at < b.valid_to)) AS stored_rows
FROM bounded b
