WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sls_prd_key) AS support, count(DISTINCT sls_ord_num) OVER () AS total
    FROM (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details)
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS baskets,
    baskets / a.support AS confidence_ab, baskets / b.support AS confidence_ba,
    baskets * a.total / (a.support * b.support) AS lift
FROM members AS a
JOIN members AS b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
GROUP BY product_a, product_b, a.support, b.support, a.total
HAVING baskets >= 3
