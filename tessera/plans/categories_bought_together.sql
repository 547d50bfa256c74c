WITH bought AS (
    SELECT DISTINCT dataset_id, order_id, product_category AS category FROM normalized_with_flags
    WHERE order_id IS NOT NULL AND product_category IS NOT NULL
), single AS (
    SELECT dataset_id, category, count(*) AS n FROM bought GROUP BY ALL
)
SELECT a.dataset_id, a.category AS category_a, b.category AS category_b, count(*) AS orders_both,
       any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b,
       count(*)::double * (SELECT count(DISTINCT order_id) FROM bought o WHERE o.dataset_id = a.dataset_id)
           / (any_value(sa.n)::double * any_value(sb.n)) AS lift
FROM bought a
JOIN bought b ON a.dataset_id = b.dataset_id AND a.order_id = b.order_id AND a.category < b.category
JOIN single sa ON sa.dataset_id = a.dataset_id AND sa.category = a.category
JOIN single sb ON sb.dataset_id = b.dataset_id AND sb.category = b.category
GROUP BY a.dataset_id, a.category, b.category
