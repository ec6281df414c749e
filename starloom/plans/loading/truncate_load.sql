SELECT * FROM later_dim_products
