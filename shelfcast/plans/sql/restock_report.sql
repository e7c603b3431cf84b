-- The restock recommendations.
SELECT * EXCLUDE (notes) FROM restock_offers
