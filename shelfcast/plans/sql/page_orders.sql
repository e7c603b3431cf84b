-- Every landing of an order.
WITH landed AS (
    SELECT page_id, fetched_at, generate_subscripts(documents, 1) AS order_pos, unnest(documents) AS document
    FROM page_states
), fields AS (
    SELECT *, document ->> 'created_at' AS time_text, document ->> 'total_price' AS total_text FROM landed
)
SELECT page_id, fetched_at, CAST(order_pos AS INTEGER) AS order_pos,
       TRY_CAST(document ->> 'id' AS BIGINT) AS order_id,
       CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND time_text >= '0001'
            THEN try_strptime(left(time_text, 19), '%Y-%m-%dT%H:%M:%S') END AS created_at,
       trim(concat(document ->> '$.customer.first_name', ' ',
                   document ->> '$.customer.last_name'), ' ') AS customer_name,
       CASE WHEN regexp_full_match(total_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(total_text AS DECIMAL(18, 2)) END AS total,
       json_extract(document, '$.line_items[*]') AS items,
       CAST(coalesce(json_array_length(document, '$.line_items'), 0) AS INTEGER) AS item_count
FROM fields
