SELECT cst_id, cst_marital_status, marital_status AS clean_cst_marital_status FROM customer_records
