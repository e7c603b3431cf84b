-- The overlap of each taker's lack with each giver's spare, both laid end to end.
WITH levels AS (
    SELECT sku, ceil(15 * sum(y) / count(*)) AS level FROM daily_sales GROUP BY sku HAVING sum(y) > 0
), gaps AS (
    SELECT sku, stock_source, level, CAST(level AS DECIMAL(25, 9)) - sum(CAST(on_hand AS DECIMAL(25, 9))) AS lack
    FROM typed_stock JOIN levels USING (sku)
    GROUP BY sku, stock_source, level
), stretches AS (
    SELECT *, sum(abs(lack)) OVER (PARTITION BY sku, sign(lack) ORDER BY abs(lack) DESC, stock_source) AS reach
    FROM gaps
)
SELECT sku, giver.stock_source AS from_source, taker.stock_source AS to_source, taker.level,
       CAST(least(taker.reach, giver.reach) - greatest(taker.reach - taker.lack, giver.reach + giver.lack) AS DOUBLE)
           AS units
FROM stretches taker
JOIN stretches giver USING (sku)
WHERE taker.lack > 0 AND giver.lack < 0 AND units > 0
