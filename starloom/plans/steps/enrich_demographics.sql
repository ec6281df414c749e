SELECT * EXCLUDE (cid), CASE WHEN cst_gndr != 'n/a' THEN cst_gndr ELSE coalesce(gen, 'n/a') END AS gender
FROM clean_customers
LEFT JOIN clean_demographics ON cst_key IS NOT DISTINCT FROM cid
