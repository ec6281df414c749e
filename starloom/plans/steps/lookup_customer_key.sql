SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, customer_key
FROM crm_sales_details
LEFT JOIN dim_customers AS customers ON sls_cust_id = customers.customer_id
