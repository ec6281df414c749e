WITH winners AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date, shipping_date, due_date, sales, sls_quantity, price
    FROM sent_sales_records
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY recorded_at DESC, msg_id DESC) = 1
)
SELECT *, 'kept' AS action FROM clean_sales ANTI JOIN winners USING (sls_ord_num, sls_prd_key)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN clean_sales USING (sls_ord_num, sls_prd_key)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN clean_sales USING (sls_ord_num, sls_prd_key)
