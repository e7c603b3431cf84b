-- One row per landed order.
SELECT page_id, order_pos, order_id, created_at, customer_name, total, item_count FROM page_orders
