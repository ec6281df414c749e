-- The sales feed, each message once.
SELECT DISTINCT * FROM crm_sales_feed
