-- The sourcing recommendations that the dropped lists give.
SELECT sku, offer.product_name, trend.trendscore, trend.avg_market_price - offer.unitcost AS potential_margin
FROM list_rows trend
JOIN list_rows offer USING (sku)
WHERE trend.trendscore >= 0.75 AND trend.avg_market_price - offer.unitcost > 10
