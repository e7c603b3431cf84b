-- The candidates that cost less than they sell for and are fast or profitable.
SELECT * EXCLUDE (cheaper) FROM purchase_candidates WHERE cheaper AND (fast_tag OR margin_tag)
