-- Each wait is paired on its own by making the wait part of the device.
WITH waits AS (SELECT unnest([1, 5, 20, 60, 1440, 10080]) AS wait_minutes),
input AS (
    SELECT * REPLACE ((wait_minutes, device_id) AS device_id), (ts, side, row_id) AS position,
        wait_minutes * 60000 AS wait
    FROM ({{events}}), waits
)
SELECT w.wait_minutes, count(r) AS pairs, count(DISTINCT r.user_id) AS users,
    count(*) FILTER (c.ts <= r.ts) AS click_first
FROM waits w LEFT JOIN ({{pairs}}) ON r.wait_minutes = w.wait_minutes
GROUP BY ALL
