SELECT sale.msg_id, sls_ord_num, sls_cust_id, customer.msg_id AS cust_msg_id, cst_key,
    sale.recorded_at < customer.recorded_at AS sale_first
FROM (FROM sent_crm_sales_details ANTI JOIN crm_cust_info ON sls_cust_id = cst_id) AS sale
LEFT JOIN crm_cust_feed AS customer ON sls_cust_id = cst_id
    AND abs(epoch_us(sale.recorded_at) - epoch_us(customer.recorded_at)) <= epoch_us(INTERVAL 24 HOURS)
WHERE sls_cust_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale.msg_id ORDER BY customer.recorded_at, customer.msg_id) = 1
