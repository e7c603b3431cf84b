-- Popular trend rows with their profitable offers.
SELECT sku, trendscore, avg_market_price, trend_source, supplier_name, product_name,
       available_text AS availablequantity, unitcost, avg_market_price - unitcost AS potential_margin
FROM typed_trends
JOIN typed_offers USING (sku)
WHERE avg_market_price - unitcost > 10 AND trendscore >= 0.75
ORDER BY potential_margin DESC, trendscore DESC
