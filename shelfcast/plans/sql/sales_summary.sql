-- Each product's average per sale day.
SELECT sku, sum(y) / count(*) AS avg_daily_sales, count(*) AS days_sold, count(*) >= 3 AS enough_history
FROM daily_sales
GROUP BY sku
