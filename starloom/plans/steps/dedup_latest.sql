SELECT COLUMNS('^cst_') FROM customer_records WHERE cst_id IS NOT NULL AND place = 1
