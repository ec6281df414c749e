SELECT prd_id, prd_key, clean_cat_id FROM product_records
