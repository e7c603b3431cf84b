-- The best sourcing recommendation of each product that is not stocked, ranked.
WITH best AS (
    SELECT * FROM sourcing_report ANTI JOIN my_stock USING (sku)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY potential_margin DESC, trendscore DESC, supplier_name) = 1
)
SELECT sku, row_number() OVER (ORDER BY potential_margin DESC, trendscore DESC, sku) AS place,
       supplier_name, potential_margin, trendscore
FROM best
