SELECT device_id, row_id AS touch_id, creative_id, country, ts, min(ts) OVER device AS first_ts,
    count(*) OVER device AS clicks
FROM ({{clicks}})
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, row_id DESC) = 1
