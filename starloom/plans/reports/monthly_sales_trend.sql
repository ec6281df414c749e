WITH calendar AS (
    SELECT category,
        unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
            AS order_month
    FROM sales_mart
    GROUP BY category
), months AS (
    SELECT calendar.category, order_month, count(order_date) AS line_count, coalesce(sum(sales), 0) AS revenue
    FROM calendar
    LEFT JOIN sales_mart AS line
        ON calendar.category IS NOT DISTINCT FROM line.category AND order_month = date_trunc('month', order_date)
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (PARTITION BY category, year(order_month) ORDER BY order_month) AS year_to_date,
    avg(revenue) OVER (PARTITION BY category ORDER BY order_month ROWS 2 PRECEDING) AS moving_average
FROM months
