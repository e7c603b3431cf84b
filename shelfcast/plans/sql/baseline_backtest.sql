-- The held-out error of three naive forecasts.
WITH known AS (
    SELECT sku, count(*) AS train_rows, avg(y) AS mean_y, arg_max(y, ds) AS last_y
    FROM series_features WHERE NOT held_out GROUP BY sku
), weekdays AS (
    SELECT sku, dow, avg(y) AS weekday_y FROM series_features WHERE NOT held_out GROUP BY sku, dow
)
SELECT sku, train_rows, count(*) AS test_rows,
       avg(abs(y - mean_y)) AS mae_mean,
       avg(abs(y - last_y)) AS mae_last,
       avg(abs(y - coalesce(weekday_y, mean_y))) AS mae_weekday
FROM series_features
JOIN known USING (sku)
LEFT JOIN weekdays USING (sku, dow)
WHERE held_out
GROUP BY sku, train_rows
