-- Every raw customer record with its cleaned values and its rank among the records of its id.
SELECT *,
    trim(cst_firstname, (FROM white_space)) AS first_name,
    trim(cst_lastname, (FROM white_space)) AS last_name,
    CASE upper(trim(cst_marital_status, (FROM white_space)))
        WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS marital_status,
    CASE upper(trim(cst_gndr, (FROM white_space))) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS gender,
    CASE WHEN regexp_full_match(cst_create_date, '\d{4}-\d\d-\d\d') AND cst_create_date > '0001'
        THEN try_cast(cst_create_date AS DATE) END AS create_date,
    row_number() OVER (
        PARTITION BY cst_id
        ORDER BY create_date DESC, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
    ) AS place
FROM crm_cust_info
