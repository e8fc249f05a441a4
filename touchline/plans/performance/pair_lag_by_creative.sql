SELECT creative_id, count(*) AS pairs,
    count(*) FILTER (lag_ms < 0) AS negative,
    count(*) FILTER (lag_ms BETWEEN 0 AND 9999) AS instant,
    count(*) FILTER (lag_ms BETWEEN 10000 AND 1200000) AS timely,
    count(*) FILTER (lag_ms > 1200000) AS stale,
    list(lag_ms ORDER BY lag_ms)[(count(*) + 1) // 2] AS median_ms,
    list(lag_ms ORDER BY lag_ms)[(9 * count(*) + 9) // 10] AS p90_ms
FROM ({{match_no_expiry}})
GROUP BY creative_id
