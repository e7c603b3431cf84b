-- The allocated lines per supplier.
WITH totals AS (
    SELECT supplier_name, count(DISTINCT sku) AS skus, sum(allocated) AS units, sum(allocated * unitcost) AS spend
    FROM allocate_purchases
    GROUP BY supplier_name
)
SELECT *, spend / nullif(sum(spend) OVER (), 0) AS spend_share FROM totals
