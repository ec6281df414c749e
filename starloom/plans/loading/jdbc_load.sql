SELECT fact.*, last_name, product_name
FROM loaded_fact AS fact
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
