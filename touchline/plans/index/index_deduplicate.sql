SELECT *, count(*) OVER (PARTITION BY user_id, creative_id, country, ts) AS copies
FROM index_docs
QUALIFY row_number() OVER (PARTITION BY user_id, creative_id, country, ts ORDER BY indexed_at, doc_id) = 1
