-- Selling products that run out within 30 days.
WITH selling AS (
    SELECT *, floor((greatest(on_hand, 0) * 30) / recent_units) AS lasts
    FROM pooled_stock JOIN sales_velocity USING (sku)
    WHERE recent_units > 0
)
SELECT sku, on_hand, recent_units, CAST(lasts AS INTEGER) AS days_left,
       (SELECT CAST(max(created_at) AS DATE) FROM typed_lines) + days_left AS stockout_date,
       recent_units - greatest(on_hand, 0) AS short_units
FROM selling
WHERE lasts < 30
