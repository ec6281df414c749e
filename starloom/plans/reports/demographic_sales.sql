SELECT
    CASE WHEN age >= 60 THEN '60+' WHEN age >= 45 THEN '45-59' WHEN age >= 30 THEN '30-44'
        WHEN age >= 0 THEN 'under 30' ELSE 'unknown' END AS age_band,
    gender, marital_status, count(DISTINCT customer_id) AS customers,
    coalesce(sum(sales) FILTER (product_line = 'Mountain'), 0) AS mountain,
    coalesce(sum(sales) FILTER (product_line = 'Road'), 0) AS road,
    coalesce(sum(sales) FILTER (product_line = 'Touring'), 0) AS touring,
    coalesce(sum(sales) FILTER (product_line = 'Other Sales'), 0) AS other_sales,
    coalesce(sum(sales) FILTER (product_line IS NULL OR product_line = 'n/a'), 0) AS no_line
FROM (
    SELECT *,
        year(order_date) - year(birthdate) - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INT AS age
    FROM sales_mart
    SEMI JOIN dim_customers USING (customer_id)
)
GROUP BY ALL
