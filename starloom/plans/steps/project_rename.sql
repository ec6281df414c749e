SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, sls_prd_key AS product_number, order_date,
    shipping_date, due_date, sales, sls_quantity AS quantity, price
FROM sales_records
