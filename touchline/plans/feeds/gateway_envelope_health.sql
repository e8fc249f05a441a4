SELECT coalesce(split_part(request_path, '?', 1), '') AS endpoint,
    count(*) AS calls,
    count(*) FILTER (coalesce(cardinality(response), 0) = 0) AS no_response,
    count(*) FILTER (cardinality(response) > 0 AND coalesce(cardinality(data), 0) = 0) AS no_data,
    count(*) FILTER (cardinality(data) > 0 AND NOT has_envelope) AS no_object,
    count(*) FILTER (has_envelope) AS complete,
    count(*) FILTER (
        has_envelope AND 'VARCHAR' IN (json_type(message['responseData']), json_type(response['data']),
            json_type(data['dataObject']))
    ) AS wrapped,
    count(*) FILTER (user_id > 0 AND device_id <> '') AS identified
FROM ({{file_messages}})
WHERE feed = 'gateway' AND message IS NOT NULL
GROUP BY 1
