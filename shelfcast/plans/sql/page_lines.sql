-- Every line item of every landing of an order.
WITH listed AS (
    SELECT *, generate_subscripts(items, 1) AS item_pos, unnest(items) AS item FROM page_orders
), fields AS (
    SELECT *, [CASE WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(TRY_CAST(raw AS DOUBLE)) THEN raw END
               FOR raw IN [item ->> 'quantity', item ->> 'price']] AS numbers
    FROM listed
)
SELECT page_id, order_pos, CAST(item_pos AS INTEGER) AS item_pos, order_id, created_at, customer_name,
       item ->> 'name' AS product, item ->> 'sku' AS sku,
       CAST(numbers[1] AS DOUBLE) AS quantity, TRY_CAST(numbers[2] AS DECIMAL(18, 2)) AS price, total
FROM fields
