SELECT backlog_date, count(order_date) AS open_lines, coalesce(sum(sales), 0) AS open_value,
    count(*) FILTER (due_date < backlog_date) AS past_due_lines
FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS backlog_date)
LEFT JOIN sales_records ON order_date <= backlog_date AND backlog_date < shipping_date
GROUP BY backlog_date
