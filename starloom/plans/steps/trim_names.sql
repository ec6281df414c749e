SELECT cst_id, cst_firstname, cst_lastname, first_name AS clean_cst_firstname, last_name AS clean_cst_lastname
FROM customer_records
