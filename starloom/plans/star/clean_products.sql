SELECT *,
    CASE WHEN prd_key IS NOT NULL THEN lead(prd_start_dt) OVER (
        PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, cat_id, prd_nm, prd_cost, prd_line
    ) - 1 END AS prd_end_dt
FROM (
    SELECT prd_id, clean_cat_id AS cat_id, clean_prd_key AS prd_key, prd_nm, clean_prd_cost AS prd_cost,
        clean_prd_line AS prd_line, start_date AS prd_start_dt
    FROM product_records
)
