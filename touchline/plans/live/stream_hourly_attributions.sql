SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, creative_id, country, count(*) AS attributions,
    count(DISTINCT user_id) AS users, avg(lag_ms) AS mean_lag_ms
FROM ({{timely_pairs}})
GROUP BY ALL
