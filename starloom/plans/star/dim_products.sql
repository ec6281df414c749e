SELECT
    row_number() OVER (
        ORDER BY prd_start_dt, prd_key, prd_id, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line
    ) AS product_key,
    prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id, cat AS category,
    subcat AS subcategory, maintenance, prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
FROM current_versions
LEFT JOIN erp_px_cat_g1v2 ON cat_id IS NOT DISTINCT FROM id
