WITH gaps AS (
    SELECT *, epoch_us(recorded_at) AS micros,
        micros - lag(micros) OVER (PARTITION BY sls_ord_num ORDER BY micros) AS gap
    FROM sent_sales_records
    WHERE sls_ord_num IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > epoch_us(INTERVAL 30 MINUTES)) OVER (PARTITION BY sls_ord_num ORDER BY micros) AS burst
    FROM gaps
)
SELECT sls_ord_num, min(msg_id) AS first_msg_id, count(*) AS line_count, count(DISTINCT sls_prd_key) AS products,
    coalesce(sum(sales), 0) AS revenue, (max(micros) - min(micros)) // 1000000 AS span_seconds
FROM numbered
GROUP BY sls_ord_num, burst
