WITH source AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS source_lines,
        coalesce(sum(sls_sales), 0) AS source_amount, coalesce(sum(sales), 0) AS cleaned
    FROM sales_records
    GROUP BY ALL
), fact AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS fact_lines,
        coalesce(sum(sales), 0) AS fact_amount,
        coalesce(sum(sales) FILTER (product_key IS NULL OR customer_key IS NULL), 0) AS orphan_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT order_month, source_lines, source_amount, cleaned - source_amount AS repair_effect,
    fact_amount - cleaned AS join_effect, fact_lines, fact_amount, orphan_amount
FROM source
JOIN fact ON order_month IS NOT DISTINCT FROM fact_month
