-- The offers that can be ordered, numbered per product from the cheapest.
SELECT sku, supplier_name, unitcost, availablequantity,
       row_number() OVER (PARTITION BY sku ORDER BY unitcost, availablequantity DESC, supplier_name) AS offer_no
FROM typed_offers
WHERE unitcost IS NOT NULL AND availablequantity > 0
