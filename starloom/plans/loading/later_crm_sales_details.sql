-- The sales lines of an extract taken after the feed.
SELECT * FROM crm_sales_details
UNION ALL
SELECT * EXCLUDE (msg_id, recorded_at, sent_at) FROM (SELECT DISTINCT * FROM crm_sales_feed)
