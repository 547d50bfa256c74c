-- Share times 100, rounded half to even at 2 places, then truncated toward zero.
SELECT dataset_id, bucket, trunc(round_even(share * 100, 2))::BIGINT AS percent
FROM region_distribution
ORDER BY dataset_id, share DESC, bucket
