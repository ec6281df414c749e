SELECT 'stopped' AS phase, * FROM star_revenue
UNION ALL
SELECT 'restarted', * FROM later_star_revenue
