SELECT make_timestamp(epoch_us(recorded_at))::DATE AS sale_date,
    hour(make_timestamp(epoch_us(recorded_at)))::INT AS sale_hour,
    category, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sales), 0) AS revenue
FROM sent_sales_records
LEFT JOIN first_product_rows ON sls_prd_key IS NOT DISTINCT FROM product_number
WHERE epoch_us(sent_at) - epoch_us(recorded_at) <= epoch_us(INTERVAL 2 HOURS)
GROUP BY ALL
