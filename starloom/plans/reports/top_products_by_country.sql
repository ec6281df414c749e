SELECT country, order_year,
    row_number() OVER (PARTITION BY country, order_year ORDER BY revenue DESC, product_number)::INT AS place,
    product_number, revenue
FROM (
    SELECT country, year(order_date)::INT AS order_year, product_number, coalesce(sum(sales), 0) AS revenue
    FROM sales_mart
    WHERE country IS NOT NULL AND product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
