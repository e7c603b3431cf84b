-- Calendar and lag features of every series with at least three days.
SELECT sku, ds, row_number() OVER series AS row_no, y,
       CAST(isodow(ds) - 1 AS INTEGER) AS dow, CAST(day(ds) AS INTEGER) AS dom, CAST(month(ds) AS INTEGER) AS mon,
       lag(y) OVER series AS lag1, lag(y, 7) OVER series AS lag7,
       row_number() OVER (PARTITION BY sku ORDER BY ds DESC) <= (count(*) OVER (PARTITION BY sku) + 4) // 5 AS held_out
FROM daily_sales
WINDOW series AS (PARTITION BY sku ORDER BY ds)
QUALIFY count(*) OVER (PARTITION BY sku) >= 3
