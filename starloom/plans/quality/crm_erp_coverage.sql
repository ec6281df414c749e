SELECT customer_number,
    count(*) FILTER (side = 1) AS crm_rows,
    count(*) FILTER (side = 2) AS demographic_rows,
    count(*) FILTER (side = 3) AS location_rows,
    count(*) FILTER (side = 4) AS dimension_rows
FROM (
    SELECT cst_key AS customer_number, 1 AS side FROM clean_customers
    UNION ALL SELECT cid, 2 FROM clean_demographics
    UNION ALL SELECT cid, 3 FROM clean_locations
    UNION ALL SELECT customer_number, 4 FROM dim_customers
)
GROUP BY ALL
HAVING NOT (crm_rows = 1 AND demographic_rows = 1 AND location_rows = 1)
