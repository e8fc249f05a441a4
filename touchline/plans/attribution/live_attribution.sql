WITH input AS (
    SELECT side, device_id, ts, creative_id, country, user_id,
        (appended_at, side, partition_no, offset_no) AS position, NULL::BIGINT AS wait
    FROM ({{topic_messages}})
    WHERE outcome = 'kept'
)
{{paired_messages}}
