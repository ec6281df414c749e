-- Lines and revenue of one build, through both surrogate keys.
SELECT country, category, count(*) AS line_count, coalesce(sum(sales), 0) AS revenue
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
GROUP BY ALL
