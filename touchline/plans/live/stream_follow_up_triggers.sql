SELECT p.user_id, p.signup_id, greatest(t.arrived_ms, s.arrived_ms) AS triggered_ms, p.creative_id, p.country, channel
FROM ({{match_in_arrival_order}}) p
JOIN ad_touches t ON t.touch_id = p.touch_id
JOIN signups s ON s.signup_id = p.signup_id
JOIN creatives c ON c.creative_id = p.creative_id AND c.follow_up
QUALIFY row_number() OVER (PARTITION BY p.user_id ORDER BY triggered_ms, p.signup_id) = 1
