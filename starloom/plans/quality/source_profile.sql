WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'erp_loc_a101' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc_a101)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), counted AS (
    SELECT table_name, column_name, value, count(*) AS n, trim(value, (FROM white_space)) AS trimmed
    FROM cells
    GROUP BY table_name, column_name, value
), layout AS (
    SELECT 'crm_cust_info' AS table_name, * FROM (DESCRIBE crm_cust_info)
    UNION ALL SELECT 'erp_cust_az12', * FROM (DESCRIBE erp_cust_az12)
    UNION ALL SELECT 'erp_loc_a101', * FROM (DESCRIBE erp_loc_a101)
    UNION ALL SELECT 'crm_prd_info', * FROM (DESCRIBE crm_prd_info)
    UNION ALL SELECT 'erp_px_cat_g1v2', * FROM (DESCRIBE erp_px_cat_g1v2)
    UNION ALL SELECT 'crm_sales_details', * FROM (DESCRIBE crm_sales_details)
)
SELECT table_name, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    CASE WHEN is_text THEN coalesce(sum(n) FILTER (trimmed = ''), 0)::BIGINT END AS blank_count,
    CASE WHEN is_text THEN coalesce(sum(n) FILTER (trimmed != '' AND trimmed != value), 0)::BIGINT END AS padded_count,
    CASE WHEN is_text THEN coalesce(max(length(value)), 0)::INT END AS max_length
FROM (SELECT table_name, column_name, column_type = 'VARCHAR' AS is_text FROM layout)
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
