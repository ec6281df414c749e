SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, product_key
FROM crm_sales_details
LEFT JOIN dim_products AS products ON sls_prd_key IS NOT DISTINCT FROM products.product_number
