SELECT creative_id,
    CASE WHEN listed IS NULL THEN 'unlisted' WHEN t IS NULL AND d IS NULL THEN 'unused'
        WHEN channel IS NULL THEN 'no_channel' END AS problem,
    coalesce(t, 0) AS touches, coalesce(d, 0) AS documents
FROM (SELECT creative_id, channel, true AS listed FROM creatives)
FULL JOIN (SELECT creative_id, count(*) AS t FROM ad_touches GROUP BY 1) USING (creative_id)
FULL JOIN (SELECT creative_id, count(*) AS d FROM index_docs GROUP BY 1) USING (creative_id)
WHERE length(creative_id) > 1 AND problem IS NOT NULL
