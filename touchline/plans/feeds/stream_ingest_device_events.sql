SELECT kind, partition_no, offset_no, appended_at::DATE AS arrival_day, device_id, ts, creative_id, country, user_id
FROM ({{topic_messages}})
WHERE outcome = 'kept'
