-- Running campaign metrics in (timestamp NULLS FIRST, event_id) order; equal rows share totals.
WITH e AS (SELECT coalesce(campaign_id, 'unknown') AS cid, event_id, "timestamp", event_type,
                  CAST(revenue AS DECIMAL(38,12)) AS rev FROM campaign_events),
r AS (
  SELECT cid AS campaign_id, event_id, "timestamp",
         count(*) FILTER (WHERE event_type = 'impression') OVER w AS impressions,
         count(*) FILTER (WHERE event_type = 'click') OVER w AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion') OVER w AS conversions,
         count(*) FILTER (WHERE event_type = 'install') OVER w AS installs,
         count(*) FILTER (WHERE event_type = 'purchase') OVER w AS purchases,
         coalesce(CAST(sum(rev) OVER w AS DOUBLE), 0.0) AS revenue,
         min("timestamp") OVER w AS start_time, max("timestamp") OVER w AS end_time
  FROM e
  WINDOW w AS (PARTITION BY cid ORDER BY "timestamp" ASC NULLS FIRST, event_id ASC NULLS FIRST
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT campaign_id, event_id, "timestamp", impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
       conversions::BIGINT AS conversions, installs::BIGINT AS installs, purchases::BIGINT AS purchases, revenue,
       start_time, end_time,
       CAST(printf('%.2f', CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0.0 END) AS DOUBLE) AS ctr_percent,
       CAST(printf('%.2f', CASE WHEN clicks > 0 THEN conversions / clicks * 100 ELSE 0.0 END) AS DOUBLE) AS cvr_percent,
       CAST(printf('%.2f', CASE WHEN impressions > 0 THEN revenue / impressions * 1000 ELSE 0.0 END) AS DOUBLE) AS cpm,
       CAST(printf('%.2f', CASE WHEN conversions > 0 THEN revenue / conversions ELSE 0.0 END) AS DOUBLE) AS cpa,
       CAST(printf('%.2f', CASE WHEN installs > 0 THEN revenue / installs ELSE 0.0 END) AS DOUBLE) AS cpi
FROM r
