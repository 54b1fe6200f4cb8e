-- Per campaign, platform, type and 1-minute window: rows, distinct users, revenue sum and mean.
WITH w AS (SELECT *, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS window_start
           FROM campaign_events WHERE "timestamp" IS NOT NULL)
SELECT campaign_id, platform, event_type, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS event_count, count(DISTINCT user_id)::BIGINT AS unique_users,
       CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE) AS total_revenue, CAST(avg(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE) AS avg_revenue
FROM w GROUP BY campaign_id, platform, event_type, window_start
