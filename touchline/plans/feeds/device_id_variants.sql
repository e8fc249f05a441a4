WITH spelled AS (
    SELECT *, translate(trim(device_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical_id
    FROM ({{feed_rows}})
    WHERE canonical_id <> ''
)
SELECT canonical_id, count(DISTINCT device_id) AS spellings,
    count(*) FILTER (feed = 'ad') AS touch_rows,
    count(*) FILTER (feed = 'gateway') AS signup_rows,
    count(*) FILTER (
        device_id NOT IN (SELECT device_id FROM spelled WHERE feed = 'ad')
        AND canonical_id IN (SELECT canonical_id FROM spelled WHERE feed = 'ad')
    ) AS stranded_signups
FROM spelled
GROUP BY canonical_id
HAVING spellings > 1
