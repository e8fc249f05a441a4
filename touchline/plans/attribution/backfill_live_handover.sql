SELECT p.* EXCLUDE (device_id, lag_ms), CASE
    WHEN greatest(t.arrived_ms, s.arrived_ms) < epoch_ms(TIMESTAMP '2025-03-24') THEN 'backfill'
    WHEN least(t.arrived_ms, s.arrived_ms) >= epoch_ms(TIMESTAMP '2025-03-24') THEN 'live'
    ELSE 'bridged'
END AS phase
FROM ({{match_in_arrival_order}}) p
JOIN ad_touches t ON t.touch_id = p.touch_id
JOIN signups s ON s.signup_id = p.signup_id
