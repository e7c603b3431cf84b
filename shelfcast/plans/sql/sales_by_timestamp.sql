-- Units per product and exact order time.
SELECT sku, created_at, sum(quantity) AS quantity FROM product_sales GROUP BY sku, created_at
