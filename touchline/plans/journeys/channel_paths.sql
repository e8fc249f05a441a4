SELECT channel_path, count(*) AS journeys, count(DISTINCT user_id) AS users, sum(n)::BIGINT AS clicks,
    avg(span) AS mean_span_ms
FROM (
    SELECT user_id, count(*) AS n, max(age_ms) AS span,
        string_agg(name, '>' ORDER BY ts, row_id) FILTER (name IS DISTINCT FROM name_before) AS channel_path
    FROM (
        SELECT *, coalesce(channel, 'unknown') AS name,
            lag(name) OVER (PARTITION BY signup_id ORDER BY ts, row_id) AS name_before
        FROM ({{journey_clicks}}) LEFT JOIN creatives USING (creative_id)
    )
    GROUP BY signup_id, user_id
)
GROUP BY channel_path
