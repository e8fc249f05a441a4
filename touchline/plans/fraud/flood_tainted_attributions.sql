WITH clicks AS ({{clicks}})
SELECT creative_id, count(*) AS pairs, count(*) FILTER (recent >= 10) AS tainted,
    count(DISTINCT device_id) FILTER (recent >= 10) AS tainted_devices, tainted / count(*) AS tainted_share
FROM (
    SELECT p.row_id, p.creative_id, p.device_id, count(*) AS recent
    FROM clicks p JOIN clicks c ON c.device_id = p.device_id AND p.ts::HUGEINT - c.ts BETWEEN 0 AND 1200000
    WHERE p.row_id IN (SELECT touch_id FROM ({{match_own_expiry}}))
    GROUP BY ALL
)
GROUP BY creative_id
