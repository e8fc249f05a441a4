WITH input AS (SELECT *, (ts, side, row_id) AS position, 1200000 AS wait FROM ({{timely_events}}))
{{credits}}
