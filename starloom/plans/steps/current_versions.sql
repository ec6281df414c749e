SELECT * EXCLUDE (prd_end_dt) FROM clean_products WHERE prd_end_dt IS NULL
