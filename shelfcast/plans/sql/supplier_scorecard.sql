-- Each supplier's offers against the cheapest for the same product.
SELECT own.supplier_name,
       count(*) AS offers,
       count(DISTINCT sku) AS skus,
       count(*) FILTER (own.availablequantity > 0) AS in_stock,
       count(DISTINCT sku) FILTER (own.supplier_name = best.supplier_name) AS wins,
       count(DISTINCT sku) FILTER (own.supplier_name = best.supplier_name
                                   AND best.availablequantity <= 0) AS empty_wins,
       avg(own.unitcost / best.unitcost) FILTER (own.unitcost > 0 AND best.unitcost > 0) AS cost_index
FROM typed_offers own
JOIN cheapest_offer best USING (sku)
GROUP BY own.supplier_name
