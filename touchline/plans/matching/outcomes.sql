-- Reads a table "given" of typed events.
WITH input AS (SELECT *, (ts, side, row_id) AS position, 1200000 AS wait FROM given),
paired AS ({{credits}}),
partners AS (
    SELECT 0 AS side, touch_id AS row_id, signup_id AS partner FROM paired
    UNION ALL
    SELECT 1, signup_id, touch_id FROM paired
),
followed AS (
    SELECT *, if(lead(ts) OVER in_order - ts::HUGEINT <= 1200000, lead(row_id) OVER in_order, NULL) AS follower
    FROM given
    WINDOW in_order AS (PARTITION BY device_id ORDER BY ts, side, row_id)
)
SELECT *, coalesce(partner, follower) AS other_id,
    CASE WHEN partner IS NOT NULL THEN 'paired' WHEN follower IS NOT NULL THEN 'replaced' ELSE 'expired' END AS outcome
FROM followed LEFT JOIN partners USING (side, row_id)
