-- Reads a table "input" of typed events and steps through each device's, carrying the running timers.
WITH RECURSIVE numbered AS (
    SELECT event, device_id, side, ts::HUGEINT AS ts,
        row_number() OVER (PARTITION BY device_id ORDER BY ts, side, row_id) AS n
    FROM input AS event
),
steps AS (
    SELECT device_id, n, side, false AS closes, [ts + 1200000] AS timers FROM numbered WHERE n = 1
    UNION ALL
    SELECT device_id, n, side, closes, if(closes, running, list_append(running, ts + 1200000))
    FROM (
        SELECT e.device_id, e.n, e.side, e.ts,
            NOT s.closes AND s.side <> e.side AND list_min(s.timers) >= e.ts AS closes,
            list_filter(s.timers, lambda timer: timer >= e.ts) AS running
        FROM steps s JOIN numbered e ON e.device_id = s.device_id AND e.n = s.n + 1
    )
)
SELECT r.event.row_id AS signup_id, c.event.row_id AS touch_id, r.event.user_id AS user_id,
    c.event.creative_id AS creative_id, c.event.country AS country, r.event.ts AS ts
FROM steps s
JOIN numbered c ON c.device_id = s.device_id AND c.n = s.n - s.side
JOIN numbered r ON r.device_id = s.device_id AND r.n = s.n - (1 - s.side)
WHERE s.closes
