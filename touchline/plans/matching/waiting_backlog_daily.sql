WITH input AS (
    SELECT *, (arrived_ms, side, row_id) AS position, NULL::BIGINT AS wait, epoch_ms(arrived_ms)::DATE AS day
    FROM ({{events}})
),
paired AS (SELECT c.row_id AS touch_id, r.row_id AS signup_id, greatest(c.day, r.day) AS paired_on FROM ({{pairs}})),
used AS (SELECT 0 AS side, touch_id AS row_id, paired_on
    FROM paired UNION ALL SELECT 1, signup_id, paired_on FROM paired),
last_events AS (
    SELECT arrival_day, side, row_id
    FROM (SELECT DISTINCT day AS arrival_day FROM input) JOIN input ON day <= arrival_day
    QUALIFY row_number() OVER (PARTITION BY arrival_day, device_id ORDER BY position DESC) = 1
)
SELECT arrival_day, (SELECT count(*) FROM paired WHERE paired_on = arrival_day) AS pairs,
    count(*) FILTER (side = 0 AND NOT coalesce(paired_on <= arrival_day, false)) AS waiting_clicks,
    count(*) FILTER (side = 1 AND NOT coalesce(paired_on <= arrival_day, false)) AS waiting_registrations
FROM last_events LEFT JOIN used USING (side, row_id)
GROUP BY arrival_day
