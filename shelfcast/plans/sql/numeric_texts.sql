-- Every text in the stored tables that is a finite decimal number, as a double, in cents and exactly.
WITH texts AS (
    SELECT unnest([quantity, price, total]) AS raw FROM order_lines
    UNION SELECT availablequantity FROM supplier_master
    UNION SELECT on_hand FROM my_stock
)
SELECT raw,
       TRY_CAST(raw AS DOUBLE) AS number,
       TRY_CAST(raw AS DECIMAL(18, 2)) AS money,
       TRY_CAST(raw AS DECIMAL(30, 18)) AS exact
FROM texts
WHERE regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(raw AS DOUBLE))
