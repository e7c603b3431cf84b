-- The five newest weekly origins of each product, with the week up to and the week after each.
SELECT sku, ds AS origin, units_7d AS past_7d, lead(units_7d, 7) OVER (PARTITION BY sku ORDER BY ds) AS actual_7d
FROM calendar_daily_sales
QUALIFY max(ds) OVER () - ds IN (0, 7, 14, 21, 28)
