-- The state and counts of every page, and whether its fetch failed.
SELECT page_id, fetch_id, state,
       count(order_pos) AS order_count,
       CAST(coalesce(sum(item_count), 0) AS BIGINT) AS item_count,
       bool_or(state IN ('http_error', 'corrupt')) OVER (PARTITION BY fetch_id) AS fetch_failed
FROM page_states
LEFT JOIN page_orders USING (page_id)
GROUP BY page_id, fetch_id, state
