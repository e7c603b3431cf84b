-- Products with low pooled stock and their cheapest deliverable offer.
SELECT shelf.sku, on_hand, coalesce(sold.avg_daily_sales, 0) AS avg_daily_sales,
       on_hand / coalesce(nullif(sold.avg_daily_sales, 0), 0.01) AS days_coverage,
       supplier_name, unitcost, availablequantity
FROM pooled_stock shelf
LEFT JOIN sales_summary sold ON sold.sku = shelf.sku
LEFT JOIN deliverable_offers offer ON offer.sku = shelf.sku AND offer_no = 1
WHERE days_coverage < 15
