-- Every stock row with its numbers parsed.
SELECT sku, stock_source, coalesce(number, 0) AS on_hand,
       CASE WHEN NOT isnan(available_stock) THEN available_stock END AS available_stock
FROM my_stock
LEFT JOIN numeric_texts ON raw = on_hand
