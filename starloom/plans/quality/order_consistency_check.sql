SELECT sls_ord_num AS order_number, count(*) AS line_count,
    count(DISTINCT sls_cust_id) AS customers, count(DISTINCT order_date) AS order_dates,
    count(*) FILTER (shipping_date < order_date) AS shipped_early, count(*) FILTER (due_date < order_date) AS due_early
FROM sales_records
WHERE sls_ord_num IS NOT NULL
GROUP BY ALL
HAVING customers > 1 OR order_dates > 1 OR shipped_early > 0 OR due_early > 0
