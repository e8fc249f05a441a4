-- Reads a table "input" of typed events, as for pairs.
SELECT r.row_id AS signup_id, c.row_id AS touch_id, r.user_id AS user_id, c.creative_id AS creative_id,
    c.country AS country, r.ts AS ts, r.device_id AS device_id,
    greatest(least(r.ts::HUGEINT - c.ts, 9223372036854775807), -9223372036854775808)::BIGINT AS lag_ms
FROM ({{pairs}})
