SELECT clean_prd_key AS product_number,
    count(*) AS versions,
    count(*) - count(start_date) AS undated,
    count(start_date) - count(DISTINCT start_date) AS tied_starts,
    count(DISTINCT clean_cat_id) AS category_ids,
    count(*) FILTER (source_end_date < start_date) AS ends_before_start,
    count(start_date) FILTER (source_end_date != next_start - 1) AS wrong_ends
FROM (
    SELECT *, min(start_date) OVER (
        PARTITION BY clean_prd_key ORDER BY start_date GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING
    ) AS next_start
    FROM product_records
)
WHERE clean_prd_key IS NOT NULL
GROUP BY ALL
HAVING category_ids > 1 OR greatest(undated, tied_starts, ends_before_start, wrong_ends) > 0
