-- The action list and the plan, one row per product.
WITH advice AS (
    SELECT sku, action, days_coverage, potential_margin FROM inventory_actions
    UNION ALL BY NAME
    SELECT sku, 'Plan' AS action, buy_qty FROM purchase_plan_baseline
)
SELECT sku, bool_or(action = 'Restock') AS restock, bool_or(action = 'Source New') AS source_new,
       bool_or(action = 'Plan') AS planned, min(days_coverage) AS days_coverage,
       max(potential_margin) AS potential_margin, min(buy_qty) AS buy_qty
FROM advice
WHERE sku IS NOT NULL
GROUP BY sku
