SELECT partition_no, offset_no, creative_id, device_id, country, ts
FROM ({{topic_messages}})
WHERE feed = 'ad' AND outcome = 'kept'
