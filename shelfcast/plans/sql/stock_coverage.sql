-- The days that each stock row lasts.
SELECT sku, stock_source, on_hand AS my_stock_qty, coalesce(sold.avg_daily_sales, 0) AS avg_daily_sales, days_sold,
       on_hand / coalesce(nullif(sold.avg_daily_sales, 0), 0.01) AS days_coverage,
       days_coverage < 15 AS restock_needed
FROM typed_stock
LEFT JOIN sales_summary sold USING (sku)
