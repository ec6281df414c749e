SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_cost AS unit_cost,
    (sls_sales - sls_quantity::DECIMAL(20, 0) * prd_cost)::DECIMAL(22, 2) AS margin
FROM clean_sales
LEFT JOIN clean_products
    ON sls_prd_key = prd_key AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
