WITH positions AS (
    SELECT group_id, topic, partition_no, last(next_offset ORDER BY committed_at, next_offset) AS position,
        count(*) FILTER (next_offset < before) AS rewinds
    FROM (
        SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, partition_no ORDER BY committed_at,
            next_offset) AS before
        FROM offset_commits
    )
    GROUP BY ALL
)
SELECT group_id, topic, partition_no, position AS next_offset, coalesce(rewinds, 0) AS rewinds,
    count(*) FILTER (position IS NULL OR offset_no >= position) AS unread,
    min(appended_at) FILTER (position IS NULL OR offset_no >= position) AS oldest_unread_at
FROM (SELECT * FROM ({{topic_records}}), (SELECT DISTINCT group_id FROM offset_commits))
LEFT JOIN positions USING (group_id, topic, partition_no)
GROUP BY ALL
