SELECT DISTINCT user_id, creative_id, country, ts
FROM index_docs
WHERE user_id IS NOT NULL AND creative_id IS NOT NULL AND ts IS NOT NULL AND country IN ('GB', 'US')
