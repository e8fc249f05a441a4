SELECT c.*, registered_at IS NOT NULL AS registered
FROM ({{clicks}}) c
LEFT JOIN (SELECT device_id, min(ts) AS registered_at FROM ({{registrations}}) GROUP BY 1) USING (device_id)
WHERE registered_at IS NULL OR ts <= registered_at
