SELECT epoch_ms(c.ts)::DATE AS click_day, c.creative_id, c.country, count(*) AS clicks,
    count(DISTINCT c.device_id) AS devices,
    count(p.user_id) AS attributions, count(DISTINCT p.user_id) AS users, count(p.user_id) / count(*) AS conversion_rate
FROM ({{clicks}}) c LEFT JOIN ({{match_own_expiry}}) p ON p.touch_id = c.row_id
GROUP BY ALL
