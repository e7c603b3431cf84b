-- Every page with its state and, if that is 'ok', its list of orders.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM order_pages
), classified AS (
    SELECT *,
           CASE WHEN status_code <> 200 THEN 'http_error'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
                WHEN json_type(document, '$.orders') NOT IN ('NULL', 'ARRAY') THEN 'corrupt'
                WHEN json_array_length(document, '$.orders') > 0 THEN 'ok'
                ELSE 'empty' END AS state
    FROM documents
)
SELECT page_id, fetch_id, fetched_at, state,
       CASE WHEN state = 'ok' THEN json_extract(document, '$.orders[*]') END AS documents
FROM classified
