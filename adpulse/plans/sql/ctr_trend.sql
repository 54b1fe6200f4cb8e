-- Dashboard line chart: mean window ctr percent per window start and campaign, last 7 days before 2026-03-30.
WITH w AS (
  SELECT coalesce(campaign_id, 'unknown') AS campaign_id,
         to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300) AS window_start, event_type, revenue
  FROM campaign_events WHERE "timestamp" IS NOT NULL),
t AS (
  SELECT campaign_id, window_start,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS rev
  FROM w GROUP BY campaign_id, window_start),
m AS (
  SELECT campaign_id, window_start, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
         conversions::BIGINT AS conversions, CAST(printf('%.2f', rev) AS DOUBLE) AS revenue,
         CAST(printf('%.2f', CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0.0 END) AS DOUBLE) AS ctr_percent,
         CAST(printf('%.2f', CASE WHEN clicks > 0 THEN conversions / clicks * 100 ELSE 0.0 END) AS DOUBLE) AS cvr_percent
  FROM t),
f AS (SELECT * FROM m WHERE window_start >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-30 00:00:00+00')
SELECT window_start, campaign_id, avg(ctr_percent) AS avg_ctr FROM f GROUP BY 1, 2
