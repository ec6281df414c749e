-- Every raw location row with its cleaned values.
SELECT *,
    replace(cid, '-', '') AS clean_cid,
    CASE coalesce(trim(cntry, (FROM white_space)), '')
        WHEN '' THEN 'n/a' WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States'
        ELSE trim(cntry, (FROM white_space)) END AS clean_cntry
FROM erp_loc_a101
