SELECT * FROM later_clean_customers
