-- The stock rows that last under 15 days once all sales are in.
SELECT sku, stock_source, my_stock_qty, avg_daily_sales, days_coverage FROM stock_coverage WHERE restock_needed
