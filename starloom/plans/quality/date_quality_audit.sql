WITH texts AS (
    SELECT 'cst_create_date' AS column_name, cst_create_date AS value FROM crm_cust_info
    UNION ALL SELECT 'bdate', bdate FROM erp_cust_az12
    UNION ALL SELECT 'prd_start_dt', prd_start_dt FROM crm_prd_info
    UNION ALL SELECT 'prd_end_dt', prd_end_dt FROM crm_prd_info
), judged AS (
    SELECT column_name, coalesce(value, '') = '' AS missing, regexp_full_match(value, '\d{4}-\d\d-\d\d') AS has_form,
        CASE WHEN has_form AND value > '0001' THEN try_cast(value AS DATE) END AS day
    FROM texts
    UNION ALL
    SELECT column_name, coalesce(value, 0) = 0, value BETWEEN 10000000 AND 99999999 AS has_form,
        CASE WHEN has_form THEN try_strptime(value::VARCHAR, '%Y%m%d')::DATE END
    FROM crm_sales_details
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
)
SELECT column_name,
    CASE WHEN missing THEN 'missing' WHEN NOT has_form THEN 'bad_form' WHEN day IS NULL THEN 'impossible'
        WHEN day > DATE '2026-01-01' THEN 'future' ELSE 'valid' END AS verdict,
    count(*) AS row_count, min(day) AS min_date, max(day) AS max_date
FROM judged
GROUP BY ALL
