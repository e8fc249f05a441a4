SELECT day AS signup_day,
    count(*) FILTER (creative_id IS NOT NULL AND is_first) AS paid_new,
    count(*) FILTER (creative_id IS NOT NULL AND NOT is_first) AS paid_returning,
    count(*) FILTER (creative_id IS NULL AND is_first) AS organic_new,
    count(*) FILTER (creative_id IS NULL AND NOT is_first) AS organic_returning,
    count(creative_id) / count(*) AS paid_share
FROM ({{credited_registrations}})
GROUP BY day
