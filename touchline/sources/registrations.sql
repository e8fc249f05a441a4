SELECT 1 AS side, signup_id AS row_id, device_id, ts, arrived_ms, user_id
FROM signups
WHERE user_id > 0 AND ts IS NOT NULL AND device_id <> ''
