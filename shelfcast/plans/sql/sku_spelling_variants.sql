-- Skus that share their folded form with another.
WITH spellings AS (
    SELECT sku, lines + offers + stock_rows + trend_rows AS row_count,
           translate(ltrim(trim(sku, ' ' || chr(160)), '0'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM sku_coverage
)
SELECT sku, folded, row_count, first_value(sku) OVER (PARTITION BY folded ORDER BY row_count DESC, sku) AS usual_sku
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
