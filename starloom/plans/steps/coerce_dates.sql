SELECT cst_id, cst_create_date, create_date AS clean_cst_create_date FROM customer_records
