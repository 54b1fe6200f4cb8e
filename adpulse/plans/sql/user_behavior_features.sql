-- Per user: distinct sessions, mean per-session duration sum, most visited screen (ties to the smallest name).
WITH s AS (SELECT user_id, session_id, sum(duration) AS d FROM user_behaviors
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2),
ss AS (SELECT user_id, count(*)::BIGINT AS session_count, avg(d) AS avg_session_duration FROM s GROUP BY 1),
sc AS (SELECT user_id, screen_name, count(*) AS n FROM user_behaviors
       WHERE user_id IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT user_id, screen_name AS favorite_screen FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, screen_name) AS rn FROM sc) WHERE rn = 1),
u AS (SELECT DISTINCT user_id FROM user_behaviors WHERE user_id IS NOT NULL)
SELECT u.user_id, coalesce(ss.session_count, 0)::BIGINT AS session_count, ss.avg_session_duration, fav.favorite_screen
FROM u LEFT JOIN ss USING (user_id) LEFT JOIN fav USING (user_id)
