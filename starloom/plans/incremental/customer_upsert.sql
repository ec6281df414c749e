WITH stored AS (
    SELECT cst_id,
        struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date) AS held
    FROM clean_customers
), candidates AS (
    SELECT cst_id, struct_pack(cst_key, cst_firstname := first_name, cst_lastname := last_name,
        cst_marital_status := marital_status, cst_gndr := gender, cst_create_date := create_date) AS offered
    FROM sent_customer_records
    WHERE cst_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY create_date DESC, msg_id DESC) = 1
), merged AS (
    SELECT *, CASE WHEN held.cst_create_date IS NULL OR offered.cst_create_date >= held.cst_create_date
        THEN coalesce(offered, held) ELSE held END AS result
    FROM stored
    FULL JOIN candidates USING (cst_id)
)
SELECT row_number() OVER (ORDER BY held IS NULL, cst_id) AS customer_key, cst_id, result.*,
    CASE WHEN held IS NULL THEN 'inserted' WHEN result IS DISTINCT FROM held THEN 'updated' ELSE 'kept' END AS action
FROM merged
