SELECT r.user_id, epoch_ms(r.ts)::DATE AS day, p.creative_id,
    row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts, r.row_id) = 1 AS is_first
FROM ({{registrations}}) r LEFT JOIN ({{match_own_expiry}}) p ON p.signup_id = r.row_id
