-- Lifetime behaviour metrics per user with event totals and engagement score.
WITH b AS (
  SELECT coalesce(user_id, 'unknown') AS user_id, count(*)::BIGINT AS behavior_count,
         count(*) FILTER (WHERE duration > 0)::BIGINT AS duration_count,
         coalesce(avg(duration) FILTER (WHERE duration > 0), 0.0) AS mean_d,
         min("timestamp") AS start_time, max("timestamp") AS end_time
  FROM user_behaviors GROUP BY 1),
e AS (SELECT user_id, count(*)::BIGINT AS total_events,
             coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS total_revenue
      FROM campaign_events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT b.user_id, behavior_count, duration_count, CAST(printf('%.2f', mean_d) AS DOUBLE) AS avg_session_duration,
       start_time, end_time, coalesce(e.total_events, 0)::BIGINT AS total_events,
       coalesce(e.total_revenue, 0.0) AS total_revenue,
       CAST(printf('%.2f', CASE WHEN coalesce(e.total_events, 0) > 0 THEN e.total_revenue / e.total_events ELSE 0.0 END) AS DOUBLE) AS avg_revenue_per_event,
       CAST(printf('%.2f', least(duration_count * mean_d * coalesce(e.total_revenue, 0.0) / 1000, 100.0)) AS DOUBLE) AS engagement_score
FROM b LEFT JOIN e USING (user_id)
