SELECT prd_id, prd_key, clean_prd_key FROM product_records
