-- The lines of each order's latest load.
SELECT *, CASE WHEN order_id IS NULL THEN 1 ELSE count(DISTINCT loaded_at) OVER (PARTITION BY order_id) END AS loads
FROM order_lines
QUALIFY order_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY order_id)
