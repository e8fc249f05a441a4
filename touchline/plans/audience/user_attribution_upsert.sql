SELECT user_id,
    first(creative_id ORDER BY ts, creative_id, country) AS first_creative_id, min(ts) AS first_ts,
    last(creative_id ORDER BY ts, creative_id, country) AS last_creative_id,
    last(country ORDER BY ts, creative_id, country) AS last_country, max(ts) AS last_ts,
    count(*) AS attributions
FROM ({{stored_attributions}})
GROUP BY user_id
