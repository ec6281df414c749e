-- Each product number's dimension row with the lowest key.
SELECT * FROM dim_products QUALIFY product_key = min(product_key) OVER (PARTITION BY product_number)
