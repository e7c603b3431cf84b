-- Each product's lowest-cost offer.
SELECT sku, supplier_name, unitcost, availablequantity
FROM typed_offers
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unitcost NULLS LAST, availablequantity DESC, supplier_name) = 1
