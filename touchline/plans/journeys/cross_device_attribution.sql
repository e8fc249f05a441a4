SELECT r.signup_id, c.row_id AS touch_id, r.user_id, c.creative_id, c.country, r.ts, c.device_id AS click_device_id
FROM ({{last_click_attribution}}) r
JOIN ({{device_links}}) l ON l.user_id = r.user_id
JOIN ({{clicks}}) c ON c.device_id = l.device_id AND r.ts::HUGEINT - c.ts BETWEEN 0 AND 604800000
WHERE r.touch_id IS NULL
QUALIFY row_number() OVER (PARTITION BY r.signup_id ORDER BY c.ts DESC, c.row_id DESC) = 1
