-- The product versions of an extract taken after the feed.
SELECT * FROM crm_prd_info
UNION ALL
SELECT * EXCLUDE (msg_id, recorded_at, sent_at) FROM (SELECT DISTINCT * FROM crm_prd_feed)
