-- The week up to each sale day and the week after it.
SELECT today.sku, today.ds, today.y,
       sum(near.y) FILTER (near.ds <= today.ds) AS past_7d,
       CASE WHEN today.ds + 7 <= (SELECT max(ds) FROM daily_sales)
            THEN coalesce(sum(near.y) FILTER (near.ds > today.ds), 0) END AS next_7d
FROM daily_sales today
JOIN daily_sales near ON near.sku = today.sku AND near.ds BETWEEN today.ds - 6 AND today.ds + 7
GROUP BY today.sku, today.ds, today.y
