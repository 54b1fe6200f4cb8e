-- Conversions and purchases per campaign-platform key and 5-minute window.
WITH w AS (SELECT coalesce(campaign_id, '') || '_' || coalesce(platform, '') AS campaign_platform,
                  to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300) AS window_start, user_id, revenue
           FROM campaign_events WHERE event_type IN ('conversion', 'purchase') AND "timestamp" IS NOT NULL)
SELECT campaign_platform, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*)::BIGINT AS conversion_count, coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS total_revenue,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM w GROUP BY campaign_platform, window_start
