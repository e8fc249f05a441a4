WITH recomputed AS (
    SELECT user_id, ts, count(*) AS n, list_sort(list(DISTINCT to_json([creative_id, country])::VARCHAR)) AS credited
    FROM ({{match_own_expiry}})
    GROUP BY ALL
),
stored AS (
    SELECT user_id, ts, count(*) AS n, list_sort(list(DISTINCT to_json([creative_id, country])::VARCHAR)) AS credited
    FROM index_docs
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, ts, coalesce(r.n, 0) AS pairs, coalesce(s.n, 0) AS documents, CASE
    WHEN s.n IS NULL THEN 'missing'
    WHEN r.n IS NULL THEN 'index_only'
    WHEN r.credited <> s.credited THEN 'conflicting'
    WHEN r.n <> s.n THEN 'miscounted'
    ELSE 'ok'
END AS status
FROM recomputed r FULL JOIN stored s USING (user_id, ts)
