SELECT *, false AS inferred FROM dim_products
UNION ALL BY NAME
SELECT (SELECT count(*) FROM dim_products) + row_number() OVER (ORDER BY sls_prd_key) AS product_key,
    sls_prd_key AS product_number, 0::DECIMAL(10, 2) AS cost, 'n/a' AS product_line,
    min(sls_order_dt) AS start_date, true AS inferred
FROM (FROM clean_sales ANTI JOIN dim_products ON sls_prd_key = product_number)
WHERE sls_prd_key IS NOT NULL
GROUP BY sls_prd_key
