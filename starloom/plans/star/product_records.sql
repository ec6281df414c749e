-- Every raw product version with its cleaned values.
SELECT *,
    replace(substr(prd_key, 1, 5), '-', '_') AS clean_cat_id,
    substr(prd_key, 7) AS clean_prd_key,
    coalesce(prd_cost, 0)::DECIMAL(10, 2) AS clean_prd_cost,
    CASE upper(trim(prd_line, (FROM white_space)))
        WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring'
        ELSE 'n/a' END AS clean_prd_line,
    CASE WHEN regexp_full_match(prd_start_dt, '\d{4}-\d\d-\d\d') AND prd_start_dt > '0001'
        THEN try_cast(prd_start_dt AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(prd_end_dt, '\d{4}-\d\d-\d\d') AND prd_end_dt > '0001'
        THEN try_cast(prd_end_dt AS DATE) END AS source_end_date
FROM crm_prd_info
