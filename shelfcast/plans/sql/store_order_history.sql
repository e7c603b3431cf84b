-- The dated lines with their month.
SELECT CAST(date_trunc('month', created_at) AS DATE) AS order_month, order_id, created_at, sku,
       coalesce(quantity, 0) AS quantity
FROM typed_lines
WHERE created_at IS NOT NULL
