SELECT device_id, time_bucket(INTERVAL 5 MINUTE, epoch_ms(ts)) - to_minutes(back) AS period_start, count(*) AS clicks,
    count(DISTINCT creative_id) AS creatives, min(ts) AS first_ts, max(ts) AS last_ts
FROM ad_touches, unnest([0, 5, 10, 15]) periods(back)
WHERE abs(ts::HUGEINT - arrived_ms) <= 3600000 AND device_id <> ''
GROUP BY ALL
HAVING count(*) >= 10
