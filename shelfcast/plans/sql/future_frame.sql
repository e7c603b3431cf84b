-- The 30 days after each series, with its last lags.
WITH series AS (
    SELECT sku, max(ds) AS last_day, list(y ORDER BY ds DESC) AS newest
    FROM daily_sales GROUP BY sku HAVING count(*) >= 3
), upcoming AS (
    SELECT *, last_day + CAST(unnest(generate_series(1, 30)) AS INTEGER) AS forecast_date FROM series
)
SELECT sku, forecast_date, CAST(isodow(forecast_date) - 1 AS INTEGER) AS dow,
       CAST(day(forecast_date) AS INTEGER) AS dom, CAST(month(forecast_date) AS INTEGER) AS mon,
       newest[1] AS lag1, coalesce(newest[7], newest[1]) AS lag7
FROM upcoming
