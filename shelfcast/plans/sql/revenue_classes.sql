-- Products ranked by revenue and classed by the share that those above them earn.
WITH products AS (
    SELECT sku, CAST(round(sum(CAST(quantity AS DECIMAL(20, 6)) * price), 2) AS DECIMAL(18, 2)) AS revenue
    FROM product_sales
    GROUP BY sku
    HAVING revenue > 0
), ranking AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS overall
    FROM products
    WINDOW best AS (ORDER BY revenue DESC, sku)
)
SELECT sku, place, revenue, so_far / overall AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranking
