-- Sales figures per day, per month and overall.
WITH periods AS (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
           unnest([strftime(created_at, '%Y-%m-%d'), strftime(created_at, '%Y-%m'), 'all']) AS period
    FROM typed_lines
    WHERE created_at IS NOT NULL
)
SELECT grain, period, count(*) AS lines, count(DISTINCT order_id) AS order_count, count(DISTINCT sku) AS sku_count,
       coalesce(sum(quantity), 0) AS units, coalesce(sum(quantity * CAST(price AS DOUBLE)), 0) AS revenue
FROM periods
GROUP BY grain, period
