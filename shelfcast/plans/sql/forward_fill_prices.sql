-- Each sale day's highest price, and the last one known.
SELECT sku, ds, max(price) AS price,
       last_value(max(price) IGNORE NULLS) OVER (PARTITION BY sku ORDER BY ds) AS filled_price
FROM product_sales
GROUP BY sku, ds
