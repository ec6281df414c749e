SELECT count(*) AS fact_rows,
    count(*) FILTER (product_key IS NULL) AS no_product,
    count(*) FILTER (customer_key IS NULL) AS no_customer,
    count(*) FILTER (product_key IS NULL AND customer_key IS NULL) AS neither
FROM fact_sales
