SELECT column_name, key_value, count(*) AS estimated_lines
FROM (SELECT sls_cust_id::VARCHAR AS sls_cust_id, sls_prd_key FROM crm_sales_details)
UNPIVOT (key_value FOR column_name IN (sls_cust_id, sls_prd_key))
GROUP BY ALL
HAVING estimated_lines * 200 >= (SELECT count(*) FROM crm_sales_details)
