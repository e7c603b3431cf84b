-- Both reports as one labelled list.
SELECT sku, product_name, available_stock AS stock_available, avg_daily_sales AS daily_sales_rate, days_coverage,
       'Restock' AS action
FROM restock_report
UNION ALL BY NAME
SELECT sku, product_name, 'Source New' AS action, trendscore, potential_margin FROM sourcing_report
