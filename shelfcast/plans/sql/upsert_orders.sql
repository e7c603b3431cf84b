-- The stored lines, with every fetched order replaced by its newest version.
SELECT * EXCLUDE (exact_quantity, loaded_at), 'stored' AS origin
FROM typed_lines ANTI JOIN latest_orders USING (order_id)
UNION ALL
SELECT * EXCLUDE (page_id, order_pos, item_pos), 'fetched'
FROM page_lines SEMI JOIN latest_orders USING (page_id, order_pos)
