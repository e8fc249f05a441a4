SELECT creative_id, count(DISTINCT signup_id) AS journeys, count(*) FILTER (n = 1) AS first_credit,
    count(*) FILTER (n = clicks) AS last_credit, sum(1 / clicks) AS linear_credit, sum(weight / weights) AS decay_credit
FROM (
    SELECT *, row_number() OVER (PARTITION BY signup_id ORDER BY ts, row_id) AS n,
        count(*) OVER (PARTITION BY signup_id) AS clicks,
        pow(0.5, age_ms / 86400000) AS weight, sum(weight) OVER (PARTITION BY signup_id) AS weights
    FROM ({{journey_clicks}})
)
GROUP BY creative_id
