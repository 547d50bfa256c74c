SELECT dataset_id,
    coalesce(sum(share_rounded) FILTER (WHERE bucket = 'male'), 0)::BIGINT AS male_strict,
    coalesce(sum(share_rounded) FILTER (WHERE bucket = 'female'), 0)::BIGINT AS female_strict,
    coalesce(sum(share_rounded) FILTER (WHERE bucket NOT IN ('male', 'female')), 0)::BIGINT AS other_strict,
    coalesce(sum(share) FILTER (WHERE lower(trim(bucket, white)) IN ('m', 'male', 'man', 'boy')), 0)::DECIMAL(20, 4) AS male_share,
    coalesce(sum(share) FILTER (WHERE lower(trim(bucket, white)) IN ('f', 'female', 'woman', 'girl')), 0)::DECIMAL(20, 4) AS female_share,
    coalesce(sum(share) FILTER (WHERE lower(trim(bucket, white)) NOT IN ('m', 'male', 'man', 'boy', 'f', 'female', 'woman', 'girl')), 0)::DECIMAL(20, 4) AS other_share
FROM gender_distribution, (SELECT concat(chr(9), chr(10), chr(11), chr(12), chr(13), ' ', chr(160), chr(12288)) AS white)
GROUP BY dataset_id
