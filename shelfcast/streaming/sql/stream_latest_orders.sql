-- The newest version of every order.
SELECT order_id, page_id, created_at, total, item_count, versions FROM latest_orders
