-- Stock beyond 37 days of recent sales.
WITH products AS (
    SELECT sku, on_hand, greatest(coalesce(recent_units, 0), 0) AS recent_units, unitcost
    FROM pooled_stock
    LEFT JOIN sales_velocity USING (sku)
    LEFT JOIN cheapest_offer USING (sku)
)
SELECT sku, on_hand, recent_units, on_hand - (recent_units * 37) / 30 AS excess_units,
       recent_units = 0 AS dead_stock, excess_units * unitcost AS excess_value
FROM products
WHERE excess_units > 0
