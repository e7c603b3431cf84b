-- The stream ends where the batch job does.
SELECT * FROM daily_sales
