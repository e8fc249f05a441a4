-- Each run is paired on its own by making the run part of the device.
WITH input AS (
    SELECT e.* REPLACE ({'run_no': run_no, 'id': device_id} AS device_id), (ts, side, row_id) AS position,
        1200000 AS wait
    FROM ({{events}}) e
    JOIN (VALUES (1, TIMESTAMP '2025-03-14 15:00:00'), (2, TIMESTAMP '2025-03-28'), (3, NULL)) runs(run_no, cutoff)
        ON cutoff IS NULL OR arrived_ms < epoch_ms(cutoff)
),
after AS (SELECT *, device_id.run_no AS run_no FROM ({{credits}})),
before AS (SELECT * REPLACE (run_no + 1 AS run_no) FROM after WHERE run_no < 3)
SELECT run_no, signup_id,
    CASE WHEN b.touch_id IS NULL THEN 'insert' WHEN a.touch_id IS NULL THEN 'delete' ELSE 'update' END AS change,
    a.touch_id, coalesce(a.user_id, b.user_id) AS user_id, a.creative_id, a.country, coalesce(a.ts, b.ts) AS ts
FROM after a FULL JOIN before b USING (run_no, signup_id)
WHERE a.touch_id IS DISTINCT FROM b.touch_id
