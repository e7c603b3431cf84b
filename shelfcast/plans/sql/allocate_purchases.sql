-- Each product's need filled from its offers in order.
WITH needs AS (
    SELECT sku, min(buy_qty) AS need FROM purchase_plan_baseline GROUP BY sku
), queue AS (
    SELECT *, need - coalesce(sum(availablequantity) OVER earlier, 0) AS open_before
    FROM deliverable_offers JOIN needs USING (sku)
    WINDOW earlier AS (PARTITION BY sku ORDER BY offer_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT sku, CAST(offer_no AS INTEGER) AS offer_no, supplier_name, unitcost, need,
       least(availablequantity, open_before) AS allocated, open_before - allocated AS still_open
FROM queue
WHERE open_before > 0
