-- The stored offers, with those of every supplier who sent a usable list replaced by it.
WITH usable AS (
    SELECT file_path, origin AS supplier_name FROM list_states WHERE source = 'supplier' AND state = 'ok'
)
SELECT supplier_name, sku, product_name, available_number AS availablequantity, unitcost, false AS refreshed
FROM typed_offers ANTI JOIN usable USING (supplier_name)
UNION ALL
SELECT supplier_name, sku, product_name, availablequantity, unitcost, true
FROM list_rows JOIN usable USING (file_path)
