-- The plan's needs funded in order of margin per cost from half of what they cost, counted in cents.
WITH needs AS (
    SELECT sku, min(buy_qty) AS need, min(unitcost) AS unitcost, min(gross_margin) AS gross_margin
    FROM purchase_plan_baseline
    GROUP BY sku
    HAVING need > 0
), charged AS (
    SELECT *, CASE WHEN unitcost > 0 THEN gross_margin / unitcost END AS margin_per_cost,
           CAST(100 * greatest(CAST(CAST(unitcost AS VARCHAR) AS DECIMAL(18, 2)), 0) AS HUGEINT) AS cents,
           cents * CAST(need AS HUGEINT) AS charge
    FROM needs
), queue AS (
    SELECT *, row_number() OVER turn AS place, sum(charge) OVER () // 2 AS budget,
           budget - sum(charge) OVER turn + charge AS open
    FROM charged
    WINDOW turn AS (ORDER BY margin_per_cost DESC NULLS FIRST, sku)
), funded AS (
    SELECT *, CASE WHEN open >= charge THEN CAST(need AS HUGEINT) WHEN open >= 0 THEN open // cents ELSE 0 END AS units
    FROM queue
)
SELECT sku, place, need, unitcost, gross_margin, margin_per_cost, CAST(units AS DOUBLE) AS funded_qty,
       CAST(CAST(units * cents AS BIGINT) * 0.01 AS DECIMAL(18, 2)) AS spend,
       CAST(CAST(budget - sum(units * cents) OVER (ORDER BY place) AS BIGINT) * 0.01 AS DECIMAL(18, 2)) AS budget_left
FROM funded
