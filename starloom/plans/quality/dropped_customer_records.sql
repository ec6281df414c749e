WITH records AS (
    SELECT *, struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date) AS raw
    FROM customer_records
)
SELECT dropped.cst_id, unnest(dropped.raw),
    CASE WHEN dropped.cst_id IS NULL THEN 'null_id' WHEN dropped.raw IS NOT DISTINCT FROM kept.raw THEN 'copy'
        WHEN dropped.create_date IS NOT DISTINCT FROM kept.create_date THEN 'tie' ELSE 'superseded' END AS reason,
    kept.create_date AS kept_date
FROM records AS dropped
LEFT JOIN (FROM records WHERE place = 1) AS kept ON dropped.cst_id = kept.cst_id
WHERE dropped.cst_id IS NULL OR dropped.place > 1
