-- Every raw demographics row with its cleaned values.
SELECT *,
    regexp_replace(cid, '^NAS', '') AS clean_cid,
    CASE WHEN regexp_full_match(bdate, '\d{4}-\d\d-\d\d') AND bdate BETWEEN '0001' AND '2026-01-01'
        THEN try_cast(bdate AS DATE) END AS clean_bdate,
    CASE upper(trim(gen, (FROM white_space)))
        WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
        ELSE 'n/a' END AS clean_gen
FROM erp_cust_az12
