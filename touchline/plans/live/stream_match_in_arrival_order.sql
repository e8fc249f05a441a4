SELECT * EXCLUDE (device_id, lag_ms) FROM ({{match_in_arrival_order}})
