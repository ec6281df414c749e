WITH options AS (
    SELECT *,
        CASE WHEN sls_ord_num IS NOT NULL THEN min(sls_order_dt) OVER (PARTITION BY sls_ord_num) END AS by_order,
        sls_ship_dt - (
            SELECT quantile_disc(sls_ship_dt - sls_order_dt, 0.5)::INT
            FROM clean_sales
            WHERE sls_ship_dt >= sls_order_dt
        ) AS by_ship
    FROM clean_sales
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_ship_dt, coalesce(by_order, by_ship) AS filled_date,
    CASE WHEN by_order IS NOT NULL THEN 'order' WHEN by_ship IS NOT NULL THEN 'ship' ELSE 'none' END AS method
FROM options
WHERE sls_order_dt IS NULL
