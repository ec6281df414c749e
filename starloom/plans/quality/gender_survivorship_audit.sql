SELECT cst_gndr AS crm_gender, coalesce(gen, 'no row') AS erp_gender, gender,
    CASE WHEN cst_gndr != 'n/a' THEN 'crm' WHEN gen != 'n/a' THEN 'erp' ELSE 'none' END AS winner,
    count(*) AS row_count, count(DISTINCT cst_id) AS customers
FROM gender_survivorship
GROUP BY ALL
