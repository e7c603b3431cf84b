-- Daily units without gaps, with trailing sums.
WITH spans AS (
    SELECT sku, min(ds) AS first_day, (SELECT max(ds) FROM daily_sales) AS last_day FROM daily_sales GROUP BY sku
), calendar AS (
    SELECT sku, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS ds FROM spans
), filled AS (
    SELECT sku, ds, coalesce(y, 0) AS y, y IS NOT NULL AS sale_day FROM calendar LEFT JOIN daily_sales USING (sku, ds)
)
SELECT *,
       sum(y) OVER (PARTITION BY sku ORDER BY ds ROWS 6 PRECEDING) AS units_7d,
       sum(y) OVER (PARTITION BY sku ORDER BY ds ROWS 29 PRECEDING) / 30 AS units_per_day
FROM filled
