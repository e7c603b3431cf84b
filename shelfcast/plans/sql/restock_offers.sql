-- Stock rows that last under 15 days, with all columns of their offers.
SELECT sku, stock_source, available_stock, on_hand AS my_stock_qty,
       coalesce(sold.avg_daily_sales, 0) AS avg_daily_sales, days_sold,
       on_hand / coalesce(nullif(sold.avg_daily_sales, 0), 0.01) AS days_coverage, true AS restock_needed,
       supplier_name, product_name, unitcost, availablequantity AS supplier_stock_qty, notes
FROM typed_stock
LEFT JOIN sales_summary sold USING (sku)
LEFT JOIN typed_offers USING (sku)
WHERE days_coverage < 15
