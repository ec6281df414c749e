SELECT COLUMNS('^sls_'), count(*) AS copies, coalesce(sum(sales) - max(sales), 0) AS excess_revenue
FROM sales_records
GROUP BY ALL
HAVING copies > 1
