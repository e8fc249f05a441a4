WITH input AS (SELECT *, (arrived_ms, side, row_id) AS position, NULL::BIGINT AS wait FROM ({{events}}))
{{credits}}
