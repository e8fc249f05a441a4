WITH RECURSIVE links AS ({{device_links}}),
suspects AS (
    SELECT device_id FROM ad_touches WHERE ts IS NOT NULL GROUP BY device_id, floor(ts / 3600000) HAVING count(*) >= 10
),
found(user_id, hops, suspect_device_id) USING KEY (user_id) AS (
    SELECT user_id, 1, min(device_id) FROM links SEMI JOIN suspects USING (device_id) GROUP BY user_id
    UNION ALL
    SELECT b.user_id, min(f.hops) + 1, min(f.suspect_device_id)
    FROM found f JOIN links a ON a.user_id = f.user_id JOIN links b USING (device_id)
    WHERE b.user_id NOT IN (SELECT user_id FROM recurring.found)
    GROUP BY b.user_id
)
SELECT * FROM found
