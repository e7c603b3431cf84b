-- Each product's cheapest offer over all supplier lists.
WITH offers AS (
    SELECT sku, origin AS supplier_name, unitcost, coalesce(availablequantity, 0) AS availablequantity
    FROM list_rows
    WHERE source = 'supplier' AND sku IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY sku) AS offers
FROM offers
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unitcost NULLS LAST, availablequantity DESC, supplier_name) = 1
