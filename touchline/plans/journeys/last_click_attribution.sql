SELECT r.row_id AS signup_id, c.row_id AS touch_id, r.user_id, c.creative_id, c.country, r.ts, r.ts - c.ts AS lag_ms
FROM ({{registrations}}) r
LEFT JOIN ({{clicks}}) c ON c.device_id = r.device_id AND r.ts::HUGEINT - c.ts BETWEEN 0 AND 604800000
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY c.ts DESC, c.row_id DESC) = 1
