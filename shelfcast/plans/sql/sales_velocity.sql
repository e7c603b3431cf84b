-- Units over the 30 days up to the latest order.
SELECT sku, sum(quantity) AS recent_units, sum(quantity) / 30 AS units_per_day
FROM product_sales
WHERE created_at >= (SELECT max(created_at) - INTERVAL 30 DAY FROM typed_lines)
GROUP BY sku
