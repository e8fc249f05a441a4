WITH calls AS (SELECT user_id, device_id, ts, request_path
    FROM ({{file_messages}}) WHERE feed = 'gateway' AND outcome = 'kept'),
waits AS (
    SELECT s.ts, min(c.ts - s.ts) AS wait
    FROM calls s LEFT JOIN (SELECT * FROM calls WHERE contains(request_path, '/v1/api/common/validSmsCode')) c
        ON c.user_id = s.user_id AND c.device_id = s.device_id AND c.ts::HUGEINT - s.ts BETWEEN 0 AND 1200000
    WHERE contains(s.request_path, '/v1/api/common/sendSmsV3')
    GROUP BY s.user_id, s.device_id, s.ts
)
SELECT epoch_ms(ts)::DATE AS send_day, count(*) AS sends, count(wait) AS verified,
    count(wait) / count(*) AS verified_share,
    avg(wait) AS mean_wait_ms
FROM waits
GROUP BY 1
