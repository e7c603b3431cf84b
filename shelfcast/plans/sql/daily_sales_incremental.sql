-- What the batches add up to.
SELECT sku, ds, sum(quantity) AS y, count(*) AS lines, max(loaded_at) AS last_loaded_at
FROM product_sales
GROUP BY sku, ds
