-- Pairs of products that share at least three baskets.
WITH baskets AS (
    SELECT DISTINCT order_id, sku
    FROM dedupe_order_lines JOIN numeric_texts ON raw = quantity
    WHERE number > 0 AND order_id IS NOT NULL AND sku IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS orders, count(DISTINCT order_id) OVER () AS n FROM baskets
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS together, a.orders AS orders_a, b.orders AS orders_b,
       together / a.n AS support, together / orders_a AS confidence_ab, together / orders_b AS confidence_ba,
       together * a.n / (orders_a * orders_b) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders, a.n
HAVING together >= 3
