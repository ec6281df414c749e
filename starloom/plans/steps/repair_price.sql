SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, price AS clean_sls_price FROM sales_records
