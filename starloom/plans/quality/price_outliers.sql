SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_price, median_price,
    CASE WHEN sls_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM clean_sales
JOIN (
    SELECT sls_prd_key, quantile_disc(sls_price, 0.5) AS median_price
    FROM clean_sales
    WHERE sls_price > 0
    GROUP BY ALL
    HAVING count(*) >= 10
) USING (sls_prd_key)
WHERE sls_price > 0 AND (sls_price >= 5 * median_price OR 5 * sls_price <= median_price)
