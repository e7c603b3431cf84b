-- Every offer with its numbers parsed.
SELECT sku, supplier_name, product_name, notes,
       CASE WHEN NOT isnan(unitcost) THEN unitcost END AS unitcost,
       availablequantity AS available_text, number AS available_number, coalesce(number, 0) AS availablequantity
FROM supplier_master
LEFT JOIN numeric_texts ON raw = availablequantity
