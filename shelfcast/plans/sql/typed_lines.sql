-- Every order line with its time, quantity, price and total parsed.
SELECT order_id,
       CASE WHEN regexp_matches(created_at, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND created_at >= '0001'
            THEN try_strptime(left(created_at, 19), '%Y-%m-%dT%H:%M:%S') END AS created_at,
       customer_name, product, sku,
       q.number AS quantity, q.exact AS exact_quantity, p.money AS price, t.money AS total, loaded_at
FROM order_lines
LEFT JOIN numeric_texts q ON q.raw = quantity
LEFT JOIN numeric_texts p ON p.raw = price
LEFT JOIN numeric_texts t ON t.raw = total
