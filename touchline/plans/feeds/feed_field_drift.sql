SELECT topic, field.key AS field_name,
    CASE json_type(field.value)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS json_type,
    count(*) AS messages, count(*) / any_value(total) AS share, min(appended_at)::DATE AS first_day,
        max(appended_at)::DATE AS last_day
FROM (
    SELECT topic, appended_at, total, unnest(map_entries(message)) AS field
    FROM (SELECT *, count(message) OVER (PARTITION BY topic) AS total FROM ({{topic_messages}}))
)
GROUP BY ALL
