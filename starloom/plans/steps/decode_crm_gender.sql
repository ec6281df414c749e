SELECT cst_id, cst_gndr, gender AS clean_cst_gndr FROM customer_records
