SELECT * FROM ad_touches
WHERE abs(ts::HUGEINT - arrived_ms) <= 3600000
QUALIFY row_number() OVER (PARTITION BY creative_id, device_id, country, ts ORDER BY arrived_ms, touch_id) = 1
