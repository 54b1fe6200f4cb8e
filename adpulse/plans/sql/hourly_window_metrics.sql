-- Per campaign and epoch-aligned 1-hour window: funnel counts, rounded revenue and rates.
WITH w AS (
  SELECT coalesce(campaign_id, 'unknown') AS campaign_id,
         to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS window_start,
         event_type, revenue, "timestamp"
  FROM campaign_events WHERE "timestamp" IS NOT NULL),
t AS (
  SELECT campaign_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
         min("timestamp") AS first_event_at, max("timestamp") AS last_event_at,
         count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
         count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
         count(*) FILTER (WHERE event_type = 'install')::BIGINT AS installs,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS rev
  FROM w GROUP BY campaign_id, window_start)
SELECT campaign_id, window_start, window_end, first_event_at, last_event_at,
       impressions, clicks, conversions, installs, purchases,
       CAST(printf('%.2f', rev) AS DOUBLE) AS revenue,
       CAST(printf('%.2f', CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0.0 END) AS DOUBLE) AS ctr_percent,
       CAST(printf('%.2f', CASE WHEN clicks > 0 THEN conversions / clicks * 100 ELSE 0.0 END) AS DOUBLE) AS cvr_percent,
       CAST(printf('%.2f', CASE WHEN impressions > 0 THEN rev / impressions * 1000 ELSE 0.0 END) AS DOUBLE) AS cpm
FROM t
