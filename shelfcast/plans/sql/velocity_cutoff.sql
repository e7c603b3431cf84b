-- The velocity from which a product is a fast seller.
SELECT skus, cutoff FROM velocity_quantiles WHERE quantile_pct = 60
