SELECT feed, allowance_minutes, count(*) AS events,
    count(*) FILTER (disorder > allowance_minutes * 60000) AS late_events,
    late_events / events AS late_share
FROM (
    SELECT feed, max(ts) OVER (PARTITION BY feed ORDER BY arrived_ms
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts::HUGEINT AS disorder
    FROM ({{feed_rows}})
    WHERE ts <= arrived_ms
), unnest([1, 5, 20, 60, 360, 1440]) allowances(allowance_minutes)
GROUP BY feed, allowance_minutes
