-- Every data row of every list.
SELECT file_path, record_no, source, origin, count(*) AS cells,
       count(*) FILTER (list_contains(required[2:], column_name)
                        AND cell IS NOT NULL AND number IS NULL) AS bad_numbers,
       max(cell) FILTER (column_name = 'sku') AS sku,
       max(cell) FILTER (source = 'supplier' AND column_name = 'product_name') AS product_name,
       max(number) FILTER (source = 'supplier' AND column_name = 'availablequantity') AS availablequantity,
       max(number) FILTER (source = 'supplier' AND column_name = 'unitcost') AS unitcost,
       max(number) FILTER (source = 'my_stock' AND column_name = 'quantity on hand') AS on_hand,
       max(number) FILTER (source = 'my_stock' AND column_name = 'available_stock') AS available_stock,
       max(number) FILTER (source = 'trend_data' AND column_name = 'trendscore') AS trendscore,
       max(number) FILTER (source = 'trend_data' AND column_name = 'avg_market_price') AS avg_market_price
FROM list_cells
JOIN list_paths USING (file_path)
GROUP BY file_path, record_no, source, origin
