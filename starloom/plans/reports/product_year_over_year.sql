WITH years AS (
    SELECT sls_prd_key AS product_number, year(order_date)::INT AS order_year, coalesce(sum(sales), 0) AS revenue
    FROM sales_records
    WHERE sls_prd_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, was.revenue AS previous_revenue,
    CASE WHEN was.revenue > 0 THEN (now.revenue - was.revenue) / was.revenue END AS growth,
    CASE sign(now.revenue * count(*) OVER product - sum(now.revenue) OVER product)
        WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'equal' END AS versus_average
FROM years AS now
LEFT JOIN years AS was ON now.product_number = was.product_number AND now.order_year = was.order_year + 1
WINDOW product AS (PARTITION BY now.product_number)
