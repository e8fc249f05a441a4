SELECT file_name, line_no, creative_id, device_id, country, ts
FROM ({{file_messages}})
WHERE feed = 'ad' AND country IN ('GB', 'US')
