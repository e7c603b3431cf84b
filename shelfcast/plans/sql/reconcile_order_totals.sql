-- Each loaded order's stated total against the value of its lines.
SELECT order_id, loaded_at,
       count(*) AS lines,
       count(*) FILTER (quantity IS NULL OR price IS NULL) AS unpriced_lines,
       CAST(round(coalesce(sum(exact_quantity * price), 0), 2) AS DECIMAL(18, 2)) AS line_amount,
       max(total) AS total,
       CAST(max(total) - line_amount AS DECIMAL(18, 2)) AS difference
FROM typed_lines
WHERE order_id IS NOT NULL
GROUP BY order_id, loaded_at
