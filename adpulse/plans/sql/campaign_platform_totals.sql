-- Per campaign and platform: rows, distinct users, exact-type funnel counts and revenue (NULL when none).
SELECT campaign_id, platform,
       count(*)::BIGINT AS total_events,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
       CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE) AS total_revenue
FROM campaign_events
GROUP BY campaign_id, platform
