WITH input AS (
    SELECT side, device_id, ts, creative_id, country, user_id, (ts, side, partition_no, offset_no) AS position,
        1200000 AS wait
    FROM ({{topic_messages}})
    WHERE outcome = 'kept' AND abs(ts::HUGEINT * 1000 - epoch_us(appended_at)) <= 3600000000
)
{{paired_messages}}
