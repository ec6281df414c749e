-- The customer feed, each message once.
SELECT DISTINCT * FROM crm_cust_feed
