SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM clean_products
