SELECT checked_key, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_customers.customer_key' AS checked_key, customer_key::VARCHAR AS key_value FROM dim_customers
    UNION ALL SELECT 'dim_customers.customer_id', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'dim_products.product_key', product_key::VARCHAR FROM dim_products
    UNION ALL SELECT 'dim_products.product_number', product_number FROM dim_products
    UNION ALL SELECT 'clean_demographics.cid', cid FROM clean_demographics
    UNION ALL SELECT 'clean_locations.cid', cid FROM clean_locations
    UNION ALL SELECT 'erp_px_cat_g1v2.id', id FROM erp_px_cat_g1v2
)
GROUP BY checked_key, key_value
HAVING key_value IS NULL OR row_count > 1
