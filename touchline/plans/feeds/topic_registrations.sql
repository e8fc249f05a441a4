SELECT partition_no, offset_no, endpoint, user_id, device_id, ts
FROM ({{topic_messages}})
WHERE feed = 'gateway' AND outcome = 'kept'
