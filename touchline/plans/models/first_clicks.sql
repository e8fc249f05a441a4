-- Reads a table "given" of typed events.
SELECT c.device_id, c.row_id AS touch_id, c.creative_id, c.ts,
    (SELECT min(r.ts)
        FROM given r WHERE r.side = 1 AND r.device_id = c.device_id AND r.ts >= c.ts) - c.ts::HUGEINT AS delay_ms
FROM (SELECT * FROM given WHERE side = 0 QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts, row_id) = 1) c
