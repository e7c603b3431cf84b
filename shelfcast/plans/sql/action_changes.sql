-- The products and actions that only the stored or only the dropped lists recommend.
WITH recommended AS (
    SELECT sku, action, 'dropped' AS change FROM inventory_actions
    UNION ALL
    SELECT sku, 'Source New', 'added' FROM listed_sourcing
    UNION ALL
    SELECT shelf.sku, 'Restock', 'added'
    FROM list_rows shelf
    LEFT JOIN sales_summary sold ON sold.sku = shelf.sku
    LEFT JOIN list_rows offer ON offer.sku = shelf.sku AND offer.source = 'supplier'
    WHERE shelf.source = 'my_stock' AND coalesce(shelf.on_hand, 0) / coalesce(nullif(avg_daily_sales, 0), 0.01) < 15
)
SELECT sku, action, min(change) AS change, count(*) AS recommendations
FROM recommended
WHERE sku IS NOT NULL
GROUP BY sku, action
HAVING count(DISTINCT recommended.change) = 1
