WITH arrivals AS ({{feed_rows}})
SELECT s.*,
    (SELECT count(*)
        FROM arrivals a
        WHERE a.feed <> s.feed AND arrived_ms > silent_from_ms AND arrived_ms < silent_to_ms) AS other_feed_rows,
    (SELECT count(*)
        FROM arrivals a
        WHERE a.feed = s.feed AND ts > silent_from_ms AND ts < silent_to_ms AND arrived_ms >= silent_to_ms) AS held_back
FROM (
    SELECT feed, arrived_ms AS silent_from_ms,
        lead(arrived_ms) OVER (PARTITION BY feed ORDER BY arrived_ms) AS silent_to_ms FROM arrivals
) s
WHERE silent_to_ms - silent_from_ms > 1200000
