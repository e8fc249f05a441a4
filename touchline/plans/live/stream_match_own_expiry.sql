SELECT * EXCLUDE (device_id, lag_ms) FROM ({{timely_pairs}})
