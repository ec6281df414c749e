SELECT * EXCLUDE (cid) FROM clean_customers LEFT JOIN clean_locations ON cst_key IS NOT DISTINCT FROM cid
