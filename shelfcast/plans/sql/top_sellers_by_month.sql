-- Each month's 20 best sellers.
WITH monthly AS (
    SELECT CAST(date_trunc('month', ds) AS DATE) AS order_month, sku, sum(y) AS units FROM daily_sales GROUP BY ALL
)
SELECT now.order_month,
       CAST(row_number() OVER (PARTITION BY now.order_month ORDER BY now.units DESC, now.sku) AS INTEGER) AS place,
       now.sku, now.units,
       now.units / nullif(sum(now.units) OVER (PARTITION BY now.order_month), 0) AS unit_share,
       coalesce(earlier.units, 0) AS previous_units
FROM monthly now
LEFT JOIN monthly earlier ON earlier.sku = now.sku AND earlier.order_month + INTERVAL 1 MONTH = now.order_month
QUALIFY place <= 20
