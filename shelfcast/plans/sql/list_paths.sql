-- The dropped files that are lists, with the headers that their folder requires.
SELECT file_path, body, source, required, regexp_extract(file_path, '/([^/]*)\.csv$', 1) AS origin
FROM list_files
JOIN (VALUES ('supplier_lists', 'supplier', ['sku', 'availablequantity', 'unitcost']),
             ('my_stock', 'my_stock', ['sku', 'quantity on hand']),
             ('trend_data', 'trend_data', ['sku', 'trendscore', 'avg_market_price'])
) AS kinds (folder, source, required) ON folder = regexp_extract(file_path, '^([^/]*)/[^/]*\.csv$', 1)
