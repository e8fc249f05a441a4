WITH daily AS (SELECT creative_id, epoch_ms(arrived_ms)::DATE AS day, count(*) AS n FROM ({{clicks}}) GROUP BY ALL),
calendar AS (
    SELECT creative_id, min(day) AS first_day,
        unnest(generate_series(min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS arrival_day
    FROM daily
    GROUP BY creative_id
)
SELECT *, CASE
    WHEN clicks >= 10 AND clicks >= 2 * baseline THEN 'spike'
    WHEN baseline >= 10 AND baseline >= 2 * clicks THEN 'drop'
    ELSE 'normal'
END AS flag
FROM (
    SELECT c.creative_id, arrival_day, coalesce(sum(n) FILTER (day = arrival_day), 0)::BIGINT AS clicks,
        if(arrival_day >= first_day + 7, coalesce(sum(n) FILTER (day < arrival_day), 0) / 7, NULL) AS baseline
    FROM calendar c LEFT JOIN daily d ON d.creative_id = c.creative_id AND day BETWEEN arrival_day - 7 AND arrival_day
    GROUP BY c.creative_id, arrival_day, first_day
)
