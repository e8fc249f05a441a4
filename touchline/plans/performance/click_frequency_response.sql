SELECT (2 ** floor(log2(frequency)))::BIGINT AS frequency_band, count(*) AS devices, sum(frequency)::BIGINT AS clicks,
    count(*) FILTER (registered) AS converted, converted / devices AS conversion_rate
FROM (SELECT device_id, registered, count(*) AS frequency FROM ({{clicks_until_registration}}) GROUP BY ALL)
GROUP BY 1
