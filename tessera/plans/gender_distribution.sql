SELECT dataset_id, bucket, sum(value)::DECIMAL(20, 4) AS share, round(sum(value))::BIGINT AS share_rounded
FROM owned_finals WHERE metric_key = 12 AND bucket IS NOT NULL
GROUP BY dataset_id, bucket
ORDER BY dataset_id, bucket
