-- Reads a table "lines" of feed and line_text, and adds the typed fields and the first test that each line fails.
SELECT *, CASE
    WHEN message IS NULL THEN 'json'
    WHEN feed = 'ad' AND NOT coalesce(length(creative_id) > 1, false) THEN 'creative'
    WHEN feed = 'ad' AND NOT coalesce(country IN ('GB', 'US'), false) THEN 'country'
    WHEN feed = 'gateway' AND NOT has_envelope THEN 'envelope'
    WHEN feed = 'gateway' AND endpoint IS NULL THEN 'endpoint'
    WHEN feed = 'gateway' AND NOT coalesce(user_id > 0, false) THEN 'user'
    WHEN NOT coalesce(device_id <> '', false) THEN 'device'
    WHEN ts IS NULL THEN 'time'
    ELSE 'kept'
END AS outcome
FROM (
    SELECT *,
        if(feed = 'ad', 0, 1) AS side,
        if(feed = 'ad', 'click', 'registration') AS kind,
        if(feed = 'ad', message['creative_id'], NULL) ->> '$' AS creative_id,
        if(feed = 'ad', message['country'], NULL) ->> '$' AS country,
        if(feed = 'ad', message['ef_idfdt'], account['idfdt']) ->> '$' AS device_id,
        list_transform([message[if(feed = 'ad', 'event_timestamp', 'responseTime')]], {{json_integer}})[1] AS ts,
        list_transform([account['id']], {{json_integer}})[1] AS user_id,
        coalesce(cardinality(account) > 0, false) AS has_envelope,
        message['requestPath'] ->> '$' AS request_path,
        CASE
            WHEN contains(request_path, '/v1/api/common/validSmsCode') THEN 'validSmsCode'
            WHEN contains(request_path, '/v1/api/common/verifyThirdAccount') THEN 'verifyThirdAccount'
            WHEN contains(request_path, '/v1/api/common/sendSmsV3') THEN 'sendSmsV3'
        END AS endpoint
    FROM (SELECT *, list_transform([data['dataObject'] ->> '$'], {{json_fields}})[1] AS account
    FROM (SELECT *, list_transform([response['data'] ->> '$'], {{json_fields}})[1] AS data
    FROM (SELECT *,
        list_transform([if(feed = 'ad', NULL, message['responseData']) ->> '$'], {{json_fields}})[1] AS response
    FROM (SELECT *, list_transform([line_text], {{json_fields}})[1] AS message FROM lines))))
)
