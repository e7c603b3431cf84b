-- The action list from the history, the newly landed orders and the dropped lists.
WITH lines AS (
    SELECT sku, created_at, quantity FROM product_sales
    UNION ALL SELECT sku, created_at, coalesce(quantity, 0) FROM ingest_orders
), rates AS (
    SELECT sku, sum(quantity) / count(DISTINCT CAST(created_at AS DATE)) AS rate FROM lines GROUP BY sku
)
SELECT shelf.sku, offer.product_name, shelf.available_stock AS stock_available, coalesce(rate, 0) AS daily_sales_rate,
       coalesce(shelf.on_hand, 0) / coalesce(nullif(rate, 0), 0.01) AS days_coverage, 'Restock' AS action
FROM list_rows shelf
LEFT JOIN rates ON rates.sku = shelf.sku
LEFT JOIN list_rows offer ON offer.sku = shelf.sku AND offer.source = 'supplier'
WHERE shelf.source = 'my_stock' AND days_coverage < 15
UNION ALL BY NAME
SELECT 'Source New' AS action, * FROM listed_sourcing
