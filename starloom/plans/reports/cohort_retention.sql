SELECT *, active_customers / first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT sls_cust_id) AS active_customers, coalesce(sum(sales), 0) AS revenue
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
        FROM sales_records
        WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL
    )
    GROUP BY ALL
)
