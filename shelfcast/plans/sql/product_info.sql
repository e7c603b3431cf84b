-- Offers with their trend rows and the gaps filled.
SELECT sku, supplier_name, availablequantity, unitcost, coalesce(trendscore, 0) AS trendscore,
       coalesce(avg_market_price, unitcost * 1.2) AS avg_market_price
FROM typed_offers
LEFT JOIN typed_trends USING (sku)
