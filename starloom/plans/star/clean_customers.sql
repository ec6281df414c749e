SELECT cst_id, cst_key, first_name AS cst_firstname, last_name AS cst_lastname,
    marital_status AS cst_marital_status, gender AS cst_gndr, create_date AS cst_create_date
FROM customer_records
WHERE cst_id IS NOT NULL AND place = 1
