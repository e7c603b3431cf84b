-- The next quantity and its sum over seven rows.
WITH led AS (
    SELECT sku, created_at, row_number() OVER series AS row_no, quantity, lead(quantity) OVER series AS next_quantity
    FROM sales_by_timestamp
    WINDOW series AS (PARTITION BY sku ORDER BY created_at)
)
SELECT *, CASE WHEN count(next_quantity) OVER seven = 7 THEN sum(next_quantity) OVER seven END AS target_sales
FROM led
WINDOW seven AS (PARTITION BY sku ORDER BY row_no ROWS 6 PRECEDING)
