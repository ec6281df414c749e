SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT sls_cust_id AS customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT sls_ord_num) AS orders, coalesce(sum(sales), 0) AS revenue
    FROM sales_records
    WHERE sls_cust_id IS NOT NULL AND order_date < DATE '2026-01-01'
    GROUP BY ALL
)
