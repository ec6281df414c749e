-- Each customer's dimension row with the lowest key.
SELECT * FROM dim_customers QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id)
