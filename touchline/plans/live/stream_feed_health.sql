SELECT topic, date_trunc('hour', appended_at) AS hour_start, count(*) AS records,
    count(*) FILTER (line_text IS NULL) AS tombstones,
    count(*) FILTER (line_text IS NOT NULL AND message IS NULL) AS malformed,
    count(*) FILTER (message IS NOT NULL AND ts IS NULL) AS untimed,
    count(*) FILTER (lead_us < -3600000000) AS late,
    count(*) FILTER (lead_us > 3600000000) AS ahead,
    count(*) FILTER (abs(lead_us) <= 3600000000) AS timely
FROM (SELECT *, ts::HUGEINT * 1000 - epoch_us(appended_at) AS lead_us FROM ({{topic_messages}}))
GROUP BY ALL
