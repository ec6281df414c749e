SELECT line.*, country, gender, marital_status, birthdate, product_name, category, subcategory, product_line, cost
FROM project_rename AS line
LEFT JOIN first_customer_rows USING (customer_id)
LEFT JOIN first_product_rows AS product ON line.product_number IS NOT DISTINCT FROM product.product_number
