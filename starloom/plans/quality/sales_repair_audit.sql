SELECT
    CASE WHEN sls_sales IS NULL THEN 'null' WHEN sls_sales <= 0 THEN 'not_positive'
        WHEN sls_quantity IS NULL OR sls_price IS NULL THEN 'unverifiable'
        WHEN sls_sales != sales THEN 'mismatch' ELSE 'ok' END AS sales_state,
    CASE sign(sls_price) WHEN 1 THEN 'ok' WHEN 0 THEN 'zero' WHEN -1 THEN 'negative' ELSE 'null' END AS price_state,
    count(*) AS line_count,
    coalesce(sum(sls_sales), 0) AS sales_before,
    coalesce(sum(sales), 0) AS sales_after,
    count(sls_sales) FILTER (sales IS NULL) AS erased_lines,
    count(*) FILTER (sales != sls_quantity::DECIMAL(20, 0) * price) AS still_inconsistent
FROM sales_records
GROUP BY ALL
