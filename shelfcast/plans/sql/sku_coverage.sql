-- Each sku's rows per table and the factors by which joins multiply them.
WITH known AS (
    SELECT sku, 'line' AS kind FROM order_lines
    UNION ALL SELECT sku, 'offer' FROM supplier_master
    UNION ALL SELECT sku, 'stock' FROM my_stock
    UNION ALL SELECT sku, 'trend' FROM trend_data
)
SELECT sku,
       count(*) FILTER (kind = 'line') AS lines,
       count(*) FILTER (kind = 'offer') AS offers,
       count(*) FILTER (kind = 'stock') AS stock_rows,
       count(*) FILTER (kind = 'trend') AS trend_rows,
       CASE WHEN offers = 0 THEN 1 ELSE offers * greatest(trend_rows, 1) END AS training_fanout,
       CASE WHEN offers = 0 THEN 0 ELSE greatest(stock_rows, 1) * greatest(trend_rows, 1) END AS plan_fanout
FROM known
WHERE sku IS NOT NULL
GROUP BY sku
