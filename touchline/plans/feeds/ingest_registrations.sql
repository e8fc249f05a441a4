SELECT file_name, line_no, endpoint, user_id, device_id, ts
FROM ({{file_messages}})
WHERE feed = 'gateway' AND outcome = 'kept'
