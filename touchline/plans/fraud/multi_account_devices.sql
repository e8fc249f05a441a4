WITH accounts AS (
    SELECT device_id, user_id, count(*) AS n, min(ts) AS debut, max(ts) AS latest FROM ({{registrations}}) GROUP BY ALL
)
SELECT device_id, count(*) AS users, sum(n)::BIGINT AS registrations, min(debut) AS first_ts, max(latest) AS last_ts,
    max((SELECT count(*)
        FROM accounts b
        WHERE b.device_id = a.device_id AND b.debut::HUGEINT - a.debut BETWEEN 0 AND 86399999)) AS peak_debuts
FROM accounts a
GROUP BY device_id
HAVING count(*) > 1
