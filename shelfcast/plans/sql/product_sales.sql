-- The lines that count as demand.
SELECT sku, created_at, CAST(created_at AS DATE) AS ds, coalesce(quantity, 0) AS quantity, price, loaded_at
FROM typed_lines
WHERE sku IS NOT NULL AND created_at IS NOT NULL
