-- Every product with history and an offer, per trend row and stock row, under the last-day forecast.
WITH forecasts AS (
    SELECT sku, greatest(30 * arg_max(y, ds), 0) AS forecast_30d FROM daily_sales GROUP BY sku HAVING count(*) >= 3
), filled AS (
    SELECT sku, forecast_30d, coalesce(trendscore, 0) AS trendscore,
           coalesce(avg_market_price, unitcost * 1.2) AS avg_market_price, availablequantity, unitcost,
           coalesce(on_hand, 0) AS on_hand, coalesce(units_per_day, 0) AS units_per_day
    FROM forecasts
    JOIN cheapest_offer USING (sku)
    LEFT JOIN typed_trends USING (sku)
    LEFT JOIN typed_stock USING (sku)
    LEFT JOIN sales_velocity USING (sku)
), tagged AS (
    SELECT *,
           avg_market_price - unitcost AS gross_margin,
           gross_margin / nullif(avg_market_price, 0) AS margin_pct,
           coalesce(unitcost < avg_market_price, false) AS cheaper,
           coalesce(units_per_day >= (SELECT cutoff FROM velocity_cutoff) OR trendscore >= 0.6, false) AS fast_tag,
           coalesce(margin_pct >= 0.15, false) AS margin_tag,
           units_per_day * 7 AS safety_stock
    FROM filled
)
SELECT *,
       CASE WHEN availablequantity > 0 THEN round_even(greatest(forecast_30d + safety_stock - on_hand, 0), 0)
            ELSE 0 END AS buy_qty,
       CASE WHEN fast_tag AND margin_tag THEN 'FAST & HIGH_MARGIN'
            WHEN fast_tag THEN 'FAST_SELLER'
            WHEN margin_tag THEN 'HIGH_MARGIN'
            ELSE 'OTHER' END AS recommend_reason
FROM tagged
