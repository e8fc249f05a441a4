WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY creative_id) AS devices
    FROM (SELECT DISTINCT creative_id, device_id
        FROM ({{clicks}}) WHERE device_id <> '00000000-0000-0000-0000-000000000000')
)
SELECT a.creative_id AS creative_a, b.creative_id AS creative_b, a.devices AS devices_a, b.devices AS devices_b,
    count(*) AS shared_devices, count(*) / (a.devices + b.devices - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.device_id = b.device_id AND a.creative_id < b.creative_id
GROUP BY 1, 2, 3, 4
