SELECT kind, file_name, line_no, device_id, ts, creative_id, country, user_id
FROM ({{file_messages}})
WHERE outcome = 'kept'
