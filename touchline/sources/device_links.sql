SELECT DISTINCT device_id, user_id
FROM ({{registrations}})
QUALIFY count(DISTINCT user_id) OVER (PARTITION BY device_id) <= 20
