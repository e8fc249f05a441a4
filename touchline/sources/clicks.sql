SELECT 0 AS side, touch_id AS row_id, device_id, ts, arrived_ms, creative_id, country
FROM ad_touches
WHERE length(creative_id) > 1 AND country IN ('GB', 'US') AND ts IS NOT NULL AND device_id <> ''
