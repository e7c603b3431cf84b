-- Opening stock less all sales, and the first time at which the sales, summed exactly, reached it.
WITH running AS (
    SELECT *, sum(CAST(quantity AS DECIMAL(38, 12))) OVER (PARTITION BY sku ORDER BY created_at) AS sold
    FROM product_sales
), shelves AS (
    SELECT sku, sum(on_hand) AS opening, sum(CAST(on_hand AS DECIMAL(38, 12))) AS stocked FROM typed_stock GROUP BY sku
)
SELECT sku, opening, opening - sum(quantity) AS remaining, min(created_at) FILTER (sold >= stocked) AS sold_out_at
FROM running
JOIN shelves USING (sku)
GROUP BY sku, opening
