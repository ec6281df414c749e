SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share
FROM (
    SELECT product_number, product_name, category, cost,
        count(DISTINCT sls_ord_num) AS orders, count(DISTINCT sls_cust_id) AS customers,
        coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0) AS revenue,
        coalesce(sum(sls_sales - sls_quantity::DECIMAL(20, 0) * cost), 0) AS margin, max(sls_order_dt) AS last_order
    FROM first_product_rows
    LEFT JOIN clean_sales ON sls_prd_key = product_number
    WHERE product_number IS NOT NULL
    GROUP BY ALL
)
