-- Lifetime campaign metrics; printf('%.2f') rounds the exact binary value half to even, like the library.
-- Revenue is summed as an exact decimal, so the total does not depend on summation order.
WITH t AS (
  SELECT coalesce(campaign_id, 'unknown') AS campaign_id,
         count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
         count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
         count(*) FILTER (WHERE event_type = 'install')::BIGINT AS installs,
         count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS revenue,
         min("timestamp") AS start_time, max("timestamp") AS end_time
  FROM campaign_events GROUP BY 1)
SELECT *,
  CAST(printf('%.2f', CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0.0 END) AS DOUBLE) AS ctr_percent,
  CAST(printf('%.2f', CASE WHEN clicks > 0 THEN conversions / clicks * 100 ELSE 0.0 END) AS DOUBLE) AS cvr_percent,
  CAST(printf('%.2f', CASE WHEN impressions > 0 THEN revenue / impressions * 1000 ELSE 0.0 END) AS DOUBLE) AS cpm,
  CAST(printf('%.2f', CASE WHEN conversions > 0 THEN revenue / conversions ELSE 0.0 END) AS DOUBLE) AS cpa,
  CAST(printf('%.2f', CASE WHEN installs > 0 THEN revenue / installs ELSE 0.0 END) AS DOUBLE) AS cpi
FROM t
