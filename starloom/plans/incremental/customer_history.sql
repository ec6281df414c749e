WITH daily AS (
    SELECT cst_id, create_date, struct_pack(cst_key, cst_firstname := first_name, cst_lastname := last_name,
        cst_marital_status := marital_status, cst_gndr := gender) AS fields
    FROM later_customer_records
    WHERE cst_id IS NOT NULL AND create_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cst_id, create_date ORDER BY place) = 1
), changes AS (
    FROM daily QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY cst_id ORDER BY create_date)
)
SELECT cst_id, (row_number() OVER in_time)::INT AS version, fields.*,
    create_date AS valid_from, lead(create_date) OVER in_time - 1 AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cst_id ORDER BY create_date)
