WITH given AS ({{timely_events}})
SELECT kind, row_id, device_id, creative_id, user_id, ts + 1200000 AS expired_ms
FROM ({{outcomes}})
WHERE outcome = 'expired'
