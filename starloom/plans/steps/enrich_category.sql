SELECT * EXCLUDE (prd_end_dt, id) FROM clean_products LEFT JOIN erp_px_cat_g1v2 ON cat_id IS NOT DISTINCT FROM id
