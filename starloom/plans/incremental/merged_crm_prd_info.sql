-- The raw product versions once each id's newest message has replaced its rows.
SELECT * FROM crm_prd_info ANTI JOIN crm_prd_feed USING (prd_id)
UNION ALL
SELECT * EXCLUDE (msg_id, recorded_at, sent_at)
FROM crm_prd_feed
WHERE prd_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY recorded_at DESC, msg_id DESC) = 1
