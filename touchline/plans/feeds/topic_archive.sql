SELECT topic, partition_no, offset_no, appended_at::DATE AS arrival_day,
    regexp_replace(line_text, '[\r\n]', ' ', 'g') AS line_text
FROM ({{topic_records}})
WHERE line_text IS NOT NULL
