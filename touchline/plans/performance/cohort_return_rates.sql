WITH visits AS (SELECT *, date_trunc('week', day)::DATE AS week FROM ({{credited_registrations}})),
members AS (
    SELECT user_id, week AS cohort_week,
        if(creative_id IS NULL, 'organic', coalesce(channel, 'unknown')) AS cohort_channel,
        count(*) OVER (PARTITION BY cohort_week, cohort_channel) AS cohort_users
    FROM visits LEFT JOIN creatives USING (creative_id)
    WHERE is_first
)
SELECT cohort_week, cohort_channel AS channel, ((week - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS return_rate
FROM members JOIN visits USING (user_id)
GROUP BY 1, 2, 3, 4
