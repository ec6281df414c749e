SELECT column_name, raw_value, decoded, count(*) AS row_count,
    decoded = 'n/a' AND coalesce(trim(raw_value, (FROM white_space)), '') NOT IN ('', 'n/a') AS lost
FROM (
    SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, marital_status AS decoded
    FROM customer_records
    UNION ALL SELECT 'cst_gndr', cst_gndr, gender FROM customer_records
    UNION ALL SELECT 'gen', gen, clean_gen FROM demographic_records
    UNION ALL SELECT 'cntry', cntry, clean_cntry FROM location_records
    UNION ALL SELECT 'prd_line', prd_line, clean_prd_line FROM product_records
)
GROUP BY column_name, raw_value, decoded
