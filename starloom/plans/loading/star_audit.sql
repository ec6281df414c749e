-- The rows that one build offers for each table, and how many of them are bad.
SELECT *,
    (SELECT count(DISTINCT row_id) FROM oversized_values AS bad WHERE bad.table_name = built.table_name) AS bad_rows
FROM (
    SELECT 'dim_customers' AS table_name, count(*) AS offered_rows FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
) AS built
