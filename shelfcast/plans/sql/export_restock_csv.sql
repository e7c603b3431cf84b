-- The restock recommendations as CSV gives them back: empty text is null.
SELECT nullif(sku, '') AS sku, nullif(stock_source, '') AS stock_source, my_stock_qty, days_coverage,
       nullif(supplier_name, '') AS supplier_name, nullif(product_name, '') AS product_name, unitcost,
       nullif(notes, '') AS notes
FROM restock_offers
