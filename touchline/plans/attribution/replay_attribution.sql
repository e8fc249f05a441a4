WITH input AS (
    SELECT side, device_id, ts, creative_id, country, user_id,
        (ts, side, creative_id, country, user_id, file_name, line_no) AS position, NULL::BIGINT AS wait
    FROM ({{file_messages}})
    WHERE outcome = 'kept'
)
{{paired_messages}}
