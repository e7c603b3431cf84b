-- Units per product and date.
SELECT sku, ds, sum(quantity) AS y FROM product_sales GROUP BY sku, ds
