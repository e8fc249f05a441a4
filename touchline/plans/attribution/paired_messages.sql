-- Reads a table "input" of kept messages, as for pairs.
SELECT r.user_id AS user_id, c.creative_id AS creative_id, c.country AS country, r.ts AS ts FROM ({{pairs}})
