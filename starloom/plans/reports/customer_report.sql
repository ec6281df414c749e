SELECT customer_id, country, year(age(DATE '2026-01-01', birthdate))::INT AS age,
    count(DISTINCT sls_ord_num) AS orders, count(DISTINCT sls_prd_key) AS products,
    coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue,
    min(sls_order_dt) AS first_order, max(sls_order_dt) AS last_order, revenue / nullif(orders, 0) AS avg_order_value
FROM first_customer_rows
LEFT JOIN clean_sales ON sls_cust_id = customer_id
GROUP BY customer_id, country, birthdate
