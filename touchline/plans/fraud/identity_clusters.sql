WITH RECURSIVE links AS ({{device_links}}),
reachable AS (
    SELECT DISTINCT user_id, user_id AS other FROM ({{registrations}})
    UNION
    SELECT r.user_id, b.user_id FROM reachable r JOIN links a ON a.user_id = r.other JOIN links b USING (device_id)
)
SELECT r.user_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_users,
    count(DISTINCT device_id) AS cluster_devices
FROM reachable r LEFT JOIN links l ON l.user_id = r.other
GROUP BY r.user_id
