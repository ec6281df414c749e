WITH visits AS (
    SELECT DISTINCT sls_cust_id, order_date AS day, min(order_date) OVER (PARTITION BY sls_cust_id) AS first_day
    FROM sales_records
    WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_date,
    count(DISTINCT sls_cust_id) FILTER (day = order_date) AS active_1,
    count(DISTINCT sls_cust_id) FILTER (day > order_date - 30) AS active_30,
    count(DISTINCT sls_cust_id) AS active_365,
    count(DISTINCT sls_cust_id) FILTER (first_day = order_date) AS new_customers
FROM (SELECT DISTINCT day AS order_date FROM visits)
JOIN visits ON day BETWEEN order_date - 364 AND order_date
GROUP BY order_date
