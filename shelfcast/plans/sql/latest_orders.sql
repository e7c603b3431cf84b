-- The last fetched landing of each order.
SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM page_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, page_id DESC, order_pos DESC) = 1
