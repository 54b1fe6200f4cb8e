-- KPIs per current profile segment ('unprofiled' without a profile) and platform.
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn
           FROM user_profiles WHERE user_id <> ''),
s AS (SELECT user_id,
             CASE WHEN coalesce(premium_user, false) THEN 'premium' WHEN coalesce(age, 0) < 25 THEN 'young'
                  WHEN coalesce(age, 0) > 55 THEN 'senior' WHEN coalesce(total_sessions, 0) > 100 THEN 'active'
                  ELSE 'casual' END AS segment
      FROM p WHERE rn = 1),
t AS (SELECT coalesce(s.segment, 'unprofiled') AS segment, e.platform, count(*)::BIGINT AS events,
             count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
             count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
             count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
             CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE) AS revenue
      FROM campaign_events e LEFT JOIN s ON e.user_id = s.user_id GROUP BY 1, 2)
SELECT *, CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0.0 END AS ctr,
          CASE WHEN clicks > 0 THEN conversions / clicks ELSE 0.0 END AS cvr
FROM t
