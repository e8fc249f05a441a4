SELECT depth,
    if(depth >= 1, coalesce(channel, 'unknown'), '*') AS channel,
    if(depth >= 2, coalesce(campaign, 'unknown'), '*') AS campaign,
    if(depth >= 3, country, '*') AS country,
    count(*) AS attributions, count(DISTINCT user_id) AS users, count(DISTINCT creative_id) AS creatives
FROM ({{stored_attributions}}) LEFT JOIN creatives USING (creative_id), unnest([0, 1, 2, 3]) depths(depth)
GROUP BY 1, 2, 3, 4
