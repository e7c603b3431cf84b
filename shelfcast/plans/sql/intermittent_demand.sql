-- Smoothed sale sizes over smoothed gaps.
WITH gaps AS (
    SELECT *, CAST(ds - lag(ds) OVER (PARTITION BY sku ORDER BY ds) AS DOUBLE) AS gap FROM daily_sales WHERE y > 0
), series AS (
    SELECT sku, count(*) AS demand_days, list(y ORDER BY ds) AS sizes, list(gap ORDER BY ds)[2:] AS gaps
    FROM gaps GROUP BY sku HAVING count(*) >= 3
)
SELECT sku, demand_days,
       list_reduce(sizes, lambda known, today: 0.1 * today + 0.9 * known) AS demand_size,
       list_reduce(gaps, lambda known, today: 0.1 * today + 0.9 * known) AS demand_gap,
       30 * demand_size / demand_gap AS forecast_30d
FROM series
