WITH input AS (
    SELECT *, (ts, side, row_id) AS position, 1200000 AS wait
    FROM (
        SELECT 0 AS side, touch_id AS row_id, * FROM ad_touches WHERE ts IS NOT NULL AND device_id <> ''
        UNION ALL BY NAME ({{registrations}})
    )
)
SELECT * EXCLUDE (device_id, lag_ms) FROM ({{credits}}) WHERE creative_id IS NOT NULL
