SELECT user_id, creative_id, country, ts, channel,
    timezone('UTC', timezone(zone, local::DATE + if(hour(local) < 10, 0, 1) + TIME '10:00:00')) AS send_at
FROM ({{local_attributions}})
WHERE follow_up
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, creative_id, country) = 1
