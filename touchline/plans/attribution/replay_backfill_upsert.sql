WITH replayed AS ({{replay_attribution}})
SELECT user_id, creative_id, country, ts, 'kept' AS change FROM index_docs ANTI JOIN replayed USING (user_id, ts)
UNION ALL
SELECT *, 'replaced' FROM replayed SEMI JOIN index_docs USING (user_id, ts)
UNION ALL
SELECT *, 'inserted' FROM replayed ANTI JOIN index_docs USING (user_id, ts)
