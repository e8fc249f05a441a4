SELECT 'ad' AS feed, device_id, ts, arrived_ms FROM ad_touches
UNION ALL
SELECT 'gateway', device_id, ts, arrived_ms FROM signups
