WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, creative_id, country) AS n
    FROM ({{stored_attributions}})
),
steps AS (
    SELECT *, true AS sent, ts::HUGEINT AS last_sent FROM numbered WHERE n = 1
    UNION ALL
    SELECT a.*, a.ts >= s.last_sent + 604800000 AS due, if(due, a.ts, s.last_sent)
    FROM steps s JOIN numbered a ON a.user_id = s.user_id AND a.n = s.n + 1
)
SELECT user_id, creative_id, country, ts, sent,
    count(*) FILTER (sent) OVER (PARTITION BY user_id ORDER BY n) AS message_no
FROM steps
