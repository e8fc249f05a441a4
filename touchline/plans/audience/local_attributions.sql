SELECT a.*, channel, campaign, follow_up, if(country = 'GB', 'Europe/London', 'America/New_York') AS zone,
    timezone(zone, timezone('UTC', epoch_ms(ts))) AS local
FROM ({{stored_attributions}}) a LEFT JOIN creatives USING (creative_id)
