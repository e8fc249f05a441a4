SELECT feed, file_name, outcome, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY feed, file_name) AS share
FROM ({{file_messages}})
GROUP BY feed, file_name, outcome
