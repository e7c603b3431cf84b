-- The features from which the saved model predicts the coming week.
WITH market AS (
    SELECT sku, max(trendscore) AS trendscore, max(avg_market_price) AS avg_market_price FROM typed_trends GROUP BY sku
), upcoming AS (
    SELECT *, (SELECT CAST(max(created_at) AS DATE) FROM typed_lines) + unnest([1, 2, 3, 4, 5, 6, 7]) AS forecast_date
    FROM cheapest_offer LEFT JOIN market USING (sku)
)
SELECT sku, forecast_date, availablequantity, coalesce(trendscore, 0) AS trendscore,
       coalesce(avg_market_price, unitcost * 1.2) AS avg_market_price,
       CAST(isodow(forecast_date) - 1 AS INTEGER) AS day_of_week, CAST(day(forecast_date) AS INTEGER) AS day_of_month
FROM upcoming
