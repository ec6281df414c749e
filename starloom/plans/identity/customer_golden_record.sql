SELECT cst_id,
    arg_min(cst_key, place) FILTER (cst_key != '') AS cst_key,
    arg_min(first_name, place) FILTER (first_name != '') AS cst_firstname,
    arg_min(last_name, place) FILTER (last_name != '') AS cst_lastname,
    coalesce(arg_min(marital_status, place) FILTER (marital_status != 'n/a'), 'n/a') AS cst_marital_status,
    coalesce(arg_min(gender, place) FILTER (gender != 'n/a'), 'n/a') AS cst_gndr,
    max(create_date) AS cst_create_date,
    len(list_filter([
        min(place) FILTER (cst_key != ''),
        min(place) FILTER (first_name != ''),
        min(place) FILTER (last_name != ''),
        min(place) FILTER (marital_status != 'n/a'),
        min(place) FILTER (gender != 'n/a')
    ], lambda first_known: first_known > 1))::INT AS fields_filled
FROM customer_records
WHERE cst_id IS NOT NULL
GROUP BY cst_id
