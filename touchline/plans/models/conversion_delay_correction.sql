WITH RECURSIVE given AS (SELECT * FROM ({{events}}) WHERE arrived_ms::HUGEINT - ts BETWEEN 0 AND 604800000),
first_clicks AS (
    SELECT coalesce(channel, 'unknown') AS channel, ((SELECT max(ts) FROM given) - ts) / 3600000 AS age,
        delay_ms / 3600000 AS delay
    FROM ({{first_clicks}}) LEFT JOIN creatives USING (creative_id)
),
estimates AS (
    SELECT channel, count(*) AS devices, count(delay) AS converted, 0.5::DOUBLE AS p, 24::DOUBLE AS m, 0 AS iteration
    FROM first_clicks
    GROUP BY channel
    UNION ALL
    SELECT channel, devices, converted, sum(w) / devices,
        greatest(sum(w * coalesce(delay, age)) / nullif(converted, 0), 0.001), iteration + 1
    FROM (
        SELECT *, p * exp(-age / m) AS s, if(delay IS NULL, s / (1 - p + s), 1) AS w
        FROM estimates JOIN first_clicks USING (channel)
        WHERE iteration < 20
    )
    GROUP BY channel, devices, converted, iteration
)
SELECT channel, devices, converted, if(converted = 0, 0, p) AS eventual_rate,
    if(converted = 0, NULL, m) AS mean_delay_hours
FROM estimates
WHERE iteration = 20
