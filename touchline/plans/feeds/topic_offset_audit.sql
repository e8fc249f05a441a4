SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(DISTINCT offset_no) AS records, count(*) - records AS refetched, count(*) FILTER (step > 1) AS gaps,
    last_offset - first_offset + 1 - records AS missing_offsets, greatest(max(step) - 1, 0) AS widest_gap,
    count(DISTINCT offset_no) FILTER (line_text IS NULL) AS tombstones
FROM (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS step
    FROM ({{fetched_records}})
)
GROUP BY topic, partition_no
