SELECT topic, partition_no, offset_no, line_text FROM ({{fetched_records}}) WHERE line_text IS NOT NULL
