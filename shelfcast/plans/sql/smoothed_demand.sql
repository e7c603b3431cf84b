-- Exponential smoothing, stepped through every calendar day as a pair of level and summed error.
WITH series AS (
    SELECT sku, count(*) AS days,
           list_reduce(list([greatest(y, 0), 0] ORDER BY ds),
                       lambda known, today: [0.1 * today[1] + 0.9 * known[1],
                                             known[2] + abs(today[1] - known[1])]) AS state
    FROM calendar_daily_sales
    GROUP BY sku
    HAVING count(*) FILTER (sale_day) >= 3
)
SELECT sku, days, state[1] AS level, 30 * state[1] AS forecast_30d, state[2] / (days - 1) AS mae FROM series
