SELECT feed, file_name, line_no, CASE
    WHEN outcome = 'json' THEN 'malformed_json'
    WHEN length(creative_id) < 2 OR country NOT IN ('GB', 'US') THEN NULL
    WHEN outcome IN ('envelope', 'endpoint') OR user_id < 1 THEN NULL
    WHEN coalesce(device_id, '') = '' THEN 'missing_key'
    WHEN outcome <> 'kept' THEN 'bad_field'
END AS reason, line_text
FROM ({{file_messages}})
WHERE reason IS NOT NULL
