SELECT dataset_id, bucket, round_even(sum(value), 0)::BIGINT AS count
FROM owned_finals WHERE metric_key = 11 AND bucket IS NOT NULL
GROUP BY dataset_id, bucket
ORDER BY dataset_id, bucket
