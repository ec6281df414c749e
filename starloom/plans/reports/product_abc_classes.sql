WITH ranked AS (
    SELECT *, row_number() OVER best_first AS place,
        sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
    FROM (SELECT sls_prd_key AS product_number, sum(sales) AS revenue FROM sales_records GROUP BY ALL)
    WHERE product_number IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_number)
)
SELECT product_number, revenue, place, so_far / total AS cumulative_share,
    CASE WHEN (so_far - revenue) * 5 < total * 4 THEN 'A' WHEN (so_far - revenue) * 20 < total * 19 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
