-- Every value of the star that breaks a limit of the warehouse, with a number that identifies its row.
WITH texts AS (
    SELECT 'dim_customers' AS table_name, customer_key AS row_id, customer_id::VARCHAR AS business_key, name, value
    FROM dim_customers
    UNPIVOT (value FOR name IN (customer_number, first_name, last_name, country, marital_status, gender))
    UNION ALL
    SELECT 'dim_products', product_key, business_key, name, value
    FROM (SELECT *, product_number AS business_key FROM dim_products)
    UNPIVOT (value FOR name IN (
        product_number, product_name, category_id, category, subcategory, maintenance, product_line))
), facts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM fact_sales
)
SELECT table_name, row_id, name AS column_name, business_key, value AS bad_value
FROM texts
WHERE length(value) > CASE WHEN name = 'product_name' THEN 100
    WHEN name IN ('marital_status', 'gender', 'maintenance') THEN 20 ELSE 50 END
UNION ALL
SELECT 'fact_sales', row_id, 'order_number', order_number, order_number FROM facts WHERE length(order_number) > 50
UNION ALL
SELECT 'fact_sales', row_id, 'sales', order_number, sales::VARCHAR FROM facts WHERE abs(sales) >= 10000000000
UNION ALL
SELECT 'fact_sales', row_id, 'price', order_number, price::VARCHAR FROM facts WHERE abs(price) >= 100000000
