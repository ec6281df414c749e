-- Every raw sales line with its cleaned values. The price is worked out in whole cents, since DuckDB divides
-- decimals as doubles.
SELECT *,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS order_date,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS shipping_date,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS due_date,
    (sls_quantity::DECIMAL(20, 0) * abs(sls_price))::DECIMAL(20, 2) AS sales,
    CASE WHEN sls_price > 0 THEN sls_price
        WHEN sls_quantity != 0 THEN sign(sls_sales) * sign(sls_quantity) * 0.01 * (
            (abs(sls_sales * 200)::BIGINT + abs(sls_quantity::BIGINT)) // (2 * abs(sls_quantity::BIGINT)))
    END::DECIMAL(12, 2) AS price
FROM crm_sales_details
