-- The lines of the landed orders in the default date range.
SELECT * EXCLUDE (page_id, order_pos, item_pos)
FROM page_lines
WHERE created_at BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-01-15'
