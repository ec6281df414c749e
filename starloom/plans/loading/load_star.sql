WITH attempts AS (
    SELECT *, sum(bad_rows) OVER (PARTITION BY attempt) = 0 AS loaded
    FROM (SELECT 1 AS attempt, * FROM star_audit UNION ALL SELECT 2, * FROM later_star_audit)
)
SELECT *,
    coalesce(arg_max(offered_rows, attempt) FILTER (loaded) OVER (PARTITION BY table_name ORDER BY attempt), 0)
        AS stored_rows
FROM attempts
