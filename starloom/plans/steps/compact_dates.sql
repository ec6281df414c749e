SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt,
    order_date AS clean_sls_order_dt, shipping_date AS clean_sls_ship_dt, due_date AS clean_sls_due_dt
FROM sales_records
