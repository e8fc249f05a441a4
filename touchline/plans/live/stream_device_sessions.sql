SELECT device_id, min(ts) AS start_ms, max(ts) AS end_ms, count(*) FILTER (side = 0) AS clicks,
    count(*) FILTER (side = 1) AS registrations, count(DISTINCT user_id) AS users
FROM (
    SELECT *, count(*) FILTER (pause > 1200000) OVER (PARTITION BY device_id ORDER BY ts) AS visit
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS pause FROM ({{timely_events}}))
)
GROUP BY device_id, visit
