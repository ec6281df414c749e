WITH compared AS (
    SELECT customer_id, was.customer_key AS old_key, now.customer_key AS new_key,
        concat_ws(',',
            CASE WHEN was.birthdate IS DISTINCT FROM now.birthdate THEN 'birthdate' END,
            CASE WHEN was.country IS DISTINCT FROM now.country THEN 'country' END,
            CASE WHEN was.create_date IS DISTINCT FROM now.create_date THEN 'create_date' END,
            CASE WHEN was.customer_number IS DISTINCT FROM now.customer_number THEN 'customer_number' END,
            CASE WHEN was.first_name IS DISTINCT FROM now.first_name THEN 'first_name' END,
            CASE WHEN was.gender IS DISTINCT FROM now.gender THEN 'gender' END,
            CASE WHEN was.last_name IS DISTINCT FROM now.last_name THEN 'last_name' END,
            CASE WHEN was.marital_status IS DISTINCT FROM now.marital_status THEN 'marital_status' END
        ) AS differing
    FROM later_first_customer_rows AS now
    LEFT JOIN first_customer_rows AS was USING (customer_id)
)
SELECT customer_id, old_key, new_key,
    CASE WHEN old_key IS NULL THEN 'added' WHEN differing != '' THEN 'changed' ELSE 'rekeyed' END AS change_kind,
    CASE WHEN old_key IS NULL THEN '' ELSE differing END AS changed_columns
FROM compared
WHERE old_key IS DISTINCT FROM new_key OR differing != ''
