SELECT 'read' AS stage, 'crm_cust_info' AS table_name, count(*) AS row_count FROM crm_cust_info
UNION ALL SELECT 'read', 'erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'read', 'erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'read', 'crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'read', 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
UNION ALL SELECT 'read', 'crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'cleaned', 'crm_cust_info', count(*) FROM clean_customers
UNION ALL SELECT 'cleaned', 'crm_prd_info', count(*) FROM clean_products
UNION ALL SELECT 'cleaned', 'crm_sales_details', count(*) FROM clean_sales
UNION ALL SELECT unnest(['built', 'loaded']), table_name, offered_rows FROM star_audit
