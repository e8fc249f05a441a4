SELECT country, clicks, coalesce(current_pairs, 0) AS current_pairs, coalesce(open_pairs, 0) AS open_pairs
FROM (SELECT coalesce(country, '') AS country, count(*) AS clicks
    FROM ad_touches WHERE ts IS NOT NULL AND device_id <> '' GROUP BY 1)
LEFT JOIN (SELECT country, count(*) AS current_pairs FROM ({{match_own_expiry}}) GROUP BY 1) USING (country)
LEFT JOIN (SELECT coalesce(country, '') AS country, count(*) AS open_pairs
    FROM ({{unfiltered_attributions}}) GROUP BY 1) USING (country)
