SELECT sls_ord_num AS order_number, product_key, customer_key, order_date, shipping_date, due_date, sales,
    sls_quantity AS quantity, price
FROM sales_records
LEFT JOIN dim_products ON sls_prd_key IS NOT DISTINCT FROM product_number
LEFT JOIN dim_customers ON sls_cust_id = customer_id
