SELECT c.*, r.row_id AS signup_id, r.user_id, r.ts - c.ts AS age_ms
FROM ({{clicks}}) c JOIN ({{registrations}}) r
    ON c.device_id = r.device_id AND r.ts::HUGEINT - c.ts BETWEEN 0 AND 604800000
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY r.ts, r.row_id) = 1
