WITH paired AS ({{match_in_arrival_order}})
SELECT device_id, kind, row_id, ts, arrived_ms, creative_id, country, user_id
FROM (
    SELECT * FROM ({{events}})
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY arrived_ms DESC, side DESC, row_id DESC) = 1
)
ANTI JOIN (SELECT 0 AS side, touch_id AS row_id FROM paired UNION ALL SELECT 1, signup_id FROM paired)
    USING (side, row_id)
