-- Every trend row with NaN as null.
SELECT sku, trend_source,
       CASE WHEN NOT isnan(trendscore) THEN trendscore END AS trendscore,
       CASE WHEN NOT isnan(avg_market_price) THEN avg_market_price END AS avg_market_price
FROM trend_data
