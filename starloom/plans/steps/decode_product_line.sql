SELECT prd_id, prd_line, clean_prd_line FROM product_records
