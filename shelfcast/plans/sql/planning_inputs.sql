-- The candidates' margins and tags.
SELECT * EXCLUDE (forecast_30d, availablequantity, safety_stock, buy_qty) FROM purchase_candidates
