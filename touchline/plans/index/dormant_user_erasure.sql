WITH retention AS (SELECT epoch_ms(TIMESTAMP '2025-03-10') AS cutoff),
dormant AS (
    SELECT user_id
    FROM (SELECT user_id, arrived_ms FROM signups UNION ALL SELECT user_id, epoch_us(indexed_at) // 1000 FROM index_docs)
    WHERE user_id > 0 GROUP BY user_id HAVING max(arrived_ms) < (FROM retention)
),
abandoned AS (
    SELECT device_id FROM signups WHERE device_id != '' AND user_id IN (FROM dormant)
    EXCEPT SELECT device_id FROM signups WHERE user_id > 0 AND user_id NOT IN (FROM dormant)
)
SELECT 'index_docs' AS table_name, doc_id AS row_id FROM index_docs WHERE user_id IN (FROM dormant)
UNION ALL SELECT 'signups', signup_id::VARCHAR FROM signups WHERE user_id IN (FROM dormant)
UNION ALL SELECT 'ad_touches', touch_id::VARCHAR FROM ad_touches
WHERE device_id IN (FROM abandoned) AND arrived_ms < (FROM retention)
