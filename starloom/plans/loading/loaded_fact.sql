-- The fact as a gated load into an empty warehouse leaves it.
SELECT * REPLACE (try_cast(sales AS DECIMAL(12, 2)) AS sales, try_cast(price AS DECIMAL(10, 2)) AS price)
FROM fact_sales
WHERE NOT EXISTS (FROM oversized_values)
