SELECT checked_key, key_value, count(*) AS row_count
FROM (
    SELECT 'fact_sales.product_key' AS checked_key, product_key::VARCHAR AS key_value
    FROM fact_sales ANTI JOIN dim_products USING (product_key)
    UNION ALL
    SELECT 'fact_sales.customer_key', customer_key::VARCHAR
    FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
    UNION ALL
    SELECT 'crm_sales_details.sls_prd_key', sls_prd_key
    FROM crm_sales_details ANTI JOIN dim_products ON sls_prd_key = product_number
    UNION ALL
    SELECT 'crm_sales_details.sls_cust_id', sls_cust_id::VARCHAR
    FROM crm_sales_details ANTI JOIN dim_customers ON sls_cust_id = customer_id
    UNION ALL
    SELECT 'dim_products.category_id', category_id
    FROM dim_products ANTI JOIN erp_px_cat_g1v2 ON category_id = id
)
WHERE key_value IS NOT NULL
GROUP BY ALL
