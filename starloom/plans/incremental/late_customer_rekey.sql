WITH keys AS (
    SELECT cst_id, row_number() OVER (ORDER BY min(arrival), cst_id) AS customer_key
    FROM (SELECT cst_id, 1 AS arrival FROM crm_cust_info UNION ALL SELECT cst_id, 2 FROM crm_cust_feed)
    WHERE cst_id IS NOT NULL
    GROUP BY cst_id
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, customer_key
FROM (FROM clean_sales ANTI JOIN crm_cust_info ON sls_cust_id = cst_id)
LEFT JOIN keys ON sls_cust_id = cst_id
