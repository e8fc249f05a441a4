SELECT r.row_id AS signup_id, r.user_id, r.device_id, count(DISTINCT c.creative_id) AS creatives,
    count(*) FILTER (c.ts <= r.ts) AS clicks_before, count(*) FILTER (c.ts > r.ts) AS clicks_after
FROM ({{registrations}}) r JOIN ({{clicks}}) c ON c.device_id = r.device_id AND abs(r.ts::HUGEINT - c.ts) <= 1200000
GROUP BY ALL
HAVING count(DISTINCT c.creative_id) > 1
