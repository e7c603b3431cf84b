-- The required columns of all dropped lists.
SELECT source, origin, sku, availablequantity, unitcost, on_hand, trendscore, avg_market_price FROM list_rows
