WITH input AS (SELECT *, (ts, side, row_id) AS position, NULL::BIGINT AS wait FROM ({{events}}))
{{credits}}
