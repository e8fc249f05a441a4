SELECT signup_id, coalesce(s.user_id, i.user_id) AS user_id, s.touch_id AS shipped_touch_id,
    i.touch_id AS intended_touch_id,
    CASE
        WHEN i.touch_id IS NULL THEN 'shipped_only'
        WHEN s.touch_id IS NULL THEN 'intended_only'
        WHEN s.creative_id = i.creative_id THEN 'same_creative'
        ELSE 'other_creative'
    END AS verdict
FROM ({{match_in_arrival_order}}) s FULL JOIN ({{match_own_expiry}}) i USING (signup_id)
WHERE s.touch_id IS DISTINCT FROM i.touch_id
