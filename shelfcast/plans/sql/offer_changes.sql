-- Stored against listed offers, for suppliers with a usable list.
WITH usable AS (
    SELECT file_path, origin AS supplier_name FROM list_states WHERE source = 'supplier' AND state = 'ok'
), earlier AS (
    SELECT supplier_name, sku, min(unitcost) AS old_cost, sum(availablequantity) AS old_available
    FROM typed_offers JOIN usable USING (supplier_name)
    GROUP BY ALL
), later AS (
    SELECT supplier_name, sku, min(unitcost) AS new_cost, sum(coalesce(availablequantity, 0)) AS new_available
    FROM list_rows JOIN usable USING (file_path)
    GROUP BY ALL
)
SELECT supplier_name, sku,
       CASE WHEN old_available IS NULL THEN 'added'
            WHEN new_available IS NULL THEN 'removed'
            WHEN old_cost IS DISTINCT FROM new_cost THEN 'repriced'
            WHEN old_available <> new_available THEN 'availability' END AS change,
       old_cost, new_cost, old_available, new_available
FROM earlier FULL JOIN later USING (supplier_name, sku)
WHERE sku IS NOT NULL AND change IS NOT NULL
