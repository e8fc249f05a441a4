WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, week_start ORDER BY users DESC, creative_id)::INT AS place
    FROM (
        SELECT country, date_trunc('week', epoch_ms(ts))::DATE AS week_start, creative_id,
            count(DISTINCT user_id) AS users
        FROM ({{stored_attributions}})
        GROUP BY ALL
    )
)
SELECT r.country, r.week_start, r.place, r.creative_id, r.users, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p
    ON (p.country, p.creative_id, p.week_start + 7) = (r.country, r.creative_id, r.week_start)
WHERE r.place <= 10
