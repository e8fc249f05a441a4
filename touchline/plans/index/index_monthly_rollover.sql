SELECT strftime(month, 'attributions_%Y_%m') AS index_name,
    if(date_diff('month', month, newest) >= 3, 'archive', 'live') AS tier,
    count(*) AS documents, count(DISTINCT user_id) AS users, max(written) AS last_indexed_at
FROM (
    SELECT user_id, make_timestamp(epoch_us(indexed_at)) AS written,
        date_trunc('month', coalesce(epoch_ms(ts), written)) AS month, max(written) OVER () AS newest
    FROM index_docs
)
GROUP BY ALL
