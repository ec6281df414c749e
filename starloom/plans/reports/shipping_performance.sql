SELECT country, year(order_date)::INT AS order_year, count(*) AS line_count,
    avg(shipping_date - order_date) AS mean_days,
    quantile_disc(shipping_date - order_date, 0.5)::INT AS median_days,
    quantile_disc(shipping_date - order_date, 0.95)::INT AS p95_days,
    count(*) FILTER (shipping_date > due_date) AS after_due
FROM sales_mart
WHERE shipping_date >= order_date
GROUP BY ALL
