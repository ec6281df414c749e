SELECT grouping(order_year, country, category)::INT AS rolled_up, order_year, country, category,
    count(*) AS line_count, count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(sales), 0) AS revenue
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales_mart)
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
