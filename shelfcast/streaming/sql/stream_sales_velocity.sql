-- Units in the 30 days before every Monday.
WITH windows AS (
    SELECT sku, y, ds + CAST(unnest(generate_series(1, 30)) AS INTEGER) AS window_end FROM daily_sales
)
SELECT sku, window_end, sum(y) AS units, sum(y) / 30 AS units_per_day
FROM windows
WHERE isodow(window_end) = 1
GROUP BY sku, window_end
