-- Orders and takings per hour, each order counted once.
WITH valued AS (
    SELECT date_trunc('hour', created_at) AS hour_start, order_id, coalesce(max(total), 0) AS total
    FROM typed_lines
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, count(*) AS order_count, CAST(sum(total) AS DECIMAL(18, 2)) AS takings
FROM valued
GROUP BY hour_start
