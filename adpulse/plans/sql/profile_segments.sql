-- Current profile per user with its segment.
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn
           FROM user_profiles WHERE user_id <> '')
SELECT user_id, age, premium_user, total_sessions,
       CASE WHEN coalesce(premium_user, false) THEN 'premium'
            WHEN coalesce(age, 0) < 25 THEN 'young'
            WHEN coalesce(age, 0) > 55 THEN 'senior'
            WHEN coalesce(total_sessions, 0) > 100 THEN 'active'
            ELSE 'casual' END AS segment
FROM p WHERE rn = 1
