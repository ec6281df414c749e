SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, sales AS clean_sls_sales FROM sales_records
