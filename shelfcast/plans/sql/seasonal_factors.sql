-- Ten alternating fits of product levels and date factors.
WITH RECURSIVE fit AS (
    SELECT 0 AS pass, sku, ds, y, CAST(NULL AS DOUBLE) AS level, CAST(1 AS DOUBLE) AS factor
    FROM daily_sales WHERE y > 0
    UNION ALL
    SELECT pass + 1, sku, ds, y, new_level, sum(y) OVER (PARTITION BY ds) / sum(new_level) OVER (PARTITION BY ds)
    FROM (SELECT *, sum(y) OVER (PARTITION BY sku) / sum(factor) OVER (PARTITION BY sku) AS new_level
          FROM fit WHERE pass < 10)
)
SELECT sku, ds, y, level, factor, y / factor AS adjusted FROM fit WHERE pass = 10
