SELECT *, attributions / sum(attributions) OVER (PARTITION BY country, channel) AS share
FROM (
    SELECT country, coalesce(channel, 'unknown') AS channel, isodow(local)::INT AS local_weekday,
        hour(local)::INT AS local_hour,
        count(*) AS attributions
    FROM ({{local_attributions}})
    GROUP BY 1, 2, 3, 4
)
