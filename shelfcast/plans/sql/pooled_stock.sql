-- Each product's stock over all locations.
SELECT sku, sum(on_hand) AS on_hand FROM typed_stock WHERE sku IS NOT NULL GROUP BY sku
