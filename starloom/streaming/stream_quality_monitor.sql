WITH memberships AS (
    SELECT *, date_trunc('hour', make_timestamp(epoch_us(recorded_at))) - to_hours(unnest(range(6))) AS start
    FROM sent_sales_records
    LEFT JOIN (SELECT DISTINCT cst_id FROM crm_cust_info) ON sls_cust_id = cst_id
)
SELECT start::DATE AS window_date, hour(start)::INT AS window_hour, count(*) AS line_count,
    count(*) FILTER (coalesce(sls_price, 0) <= 0) AS bad_prices,
    count(*) - count(order_date) AS bad_dates,
    count(*) - count(cst_id) AS unknown_customers,
    greatest(bad_prices, bad_dates, unknown_customers) * 10 > line_count AS alert
FROM memberships
GROUP BY start
