SELECT fact.*, customer_id, last_name, country, gender, product_number, category
FROM loaded_fact AS fact
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
