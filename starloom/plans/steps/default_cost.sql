SELECT prd_id, prd_cost, clean_prd_cost FROM product_records
