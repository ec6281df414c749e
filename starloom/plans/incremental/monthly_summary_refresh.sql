SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue, max(sls_price) AS max_price
FROM sales_merge
GROUP BY ALL
