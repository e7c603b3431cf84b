-- Demand during the shortest lead time plus a buffer, against the pooled stock.
WITH days AS (
    SELECT sku, ds, sum(quantity) AS y
    FROM product_sales
    WHERE created_at >= (SELECT max(created_at) - INTERVAL 30 DAY FROM typed_lines)
    GROUP BY sku, ds
), selling AS (
    SELECT sku, sum(y) / 30 AS units_per_day, sqrt(greatest(sum(y * y) / 30 - units_per_day ^ 2, 0)) AS daily_spread
    FROM days
    GROUP BY sku
    HAVING units_per_day > 0
), fastest AS (
    SELECT sku, number AS lead_days, origin AS supplier_name
    FROM list_rows JOIN list_cells USING (file_path, record_no)
    WHERE column_name = 'lead time (days)' AND number >= 0 AND availablequantity > 0
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY number, origin) = 1
)
SELECT sku, units_per_day, daily_spread, lead_days, supplier_name, coalesce(shelf.on_hand, 0) AS on_hand,
       units_per_day * lead_days + 1.65 * daily_spread * sqrt(lead_days) AS reorder_point,
       coalesce(shelf.on_hand, 0) <= reorder_point AS order_now
FROM selling
JOIN fastest USING (sku)
LEFT JOIN pooled_stock shelf USING (sku)
