-- Faults per load date.
WITH lines AS (
    SELECT *, order_id IS NOT NULL AND loaded_at > min(loaded_at) OVER (PARTITION BY order_id) AS again FROM typed_lines
)
SELECT CAST(loaded_at AS DATE) AS load_date,
       count(*) AS lines,
       count(*) FILTER (order_id IS NULL) AS no_order_id,
       count(*) FILTER (created_at IS NULL) AS bad_time,
       count(*) FILTER (sku IS NULL OR sku = '') AS no_sku,
       count(*) FILTER (quantity IS NULL) AS bad_quantity,
       count(*) FILTER (quantity < 0) AS negative_quantity,
       count(*) FILTER (price IS NULL) AS bad_price,
       count(*) FILTER (again) AS reloaded
FROM lines
GROUP BY load_date
