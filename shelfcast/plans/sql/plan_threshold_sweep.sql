-- The plan's size and cost under each combination of thresholds.
WITH by_trend AS (
    SELECT quantile_pct, cutoff, unnest([60, 75, 90]) AS trend_pct FROM velocity_quantiles
), settings AS (
    SELECT *, unnest([15, 25, 35]) AS margin_min_pct FROM by_trend
)
SELECT quantile_pct, trend_pct, margin_min_pct, count(sku) AS plan_rows, count(DISTINCT sku) AS skus,
       coalesce(sum(buy_qty), 0) AS buy_units, coalesce(sum(buy_qty * unitcost), 0) AS spend
FROM settings
LEFT JOIN purchase_candidates
  ON cheaper AND (units_per_day >= cutoff OR trendscore >= trend_pct / 100 OR margin_pct >= margin_min_pct / 100)
GROUP BY quantile_pct, trend_pct, margin_min_pct
