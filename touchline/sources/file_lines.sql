SELECT 'ad' AS feed, * FROM ad_lines
UNION ALL
SELECT 'gateway', * FROM gateway_lines
