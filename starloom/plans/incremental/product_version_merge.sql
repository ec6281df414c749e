SELECT * FROM merged_clean_products
