WITH starts AS (
    SELECT topic, partition_no, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
    FROM offset_commits
    WHERE group_id = 'attribution_live'
    GROUP BY ALL
),
input AS (
    SELECT side, device_id, ts, creative_id, country, user_id,
        (appended_at, side, partition_no, offset_no) AS position, NULL::BIGINT AS wait
    FROM ({{topic_messages}}) LEFT JOIN starts USING (topic, partition_no)
    WHERE outcome = 'kept' AND (next_offset IS NULL OR offset_no >= next_offset)
)
{{paired_messages}}
