-- Campaign-platform totals with ctr and cvr as unrounded fractions (0.0 on a zero denominator).
WITH t AS (
  SELECT campaign_id, platform,
         count(*)::BIGINT AS total_events,
         count(DISTINCT user_id)::BIGINT AS unique_users,
         count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
         count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
         CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE) AS total_revenue
  FROM campaign_events GROUP BY campaign_id, platform)
SELECT *,
       CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0.0 END AS ctr,
       CASE WHEN clicks > 0 THEN conversions / clicks ELSE 0.0 END AS cvr
FROM t
