WITH ranked AS (
    SELECT dataset_id, order_amount, row_number() OVER (PARTITION BY dataset_id ORDER BY order_amount) AS place,
           count(*) OVER (PARTITION BY dataset_id) AS every
    FROM normalized_with_flags WHERE order_amount IS NOT NULL
), medians AS (
    SELECT dataset_id, max(order_amount) FILTER (WHERE place = (every + 1) // 2)
               + max(order_amount) FILTER (WHERE place = every // 2 + 1) AS twice
    FROM ranked GROUP BY dataset_id
)
SELECT row_id, dataset_id, batch_id, order_amount, round(twice * 0.5, 8)::decimal(28, 8) AS median_amount
FROM normalized_with_flags JOIN medians USING (dataset_id)
WHERE twice > 0 AND 2 * abs(order_amount) > 100 * twice
