-- One overview row over events and behaviours.
WITH e AS (
  SELECT count(DISTINCT coalesce(campaign_id, 'unknown'))::BIGINT AS total_campaigns,
         count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS total_impressions,
         count(*) FILTER (WHERE event_type = 'click')::BIGINT AS total_clicks,
         coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS rev
  FROM campaign_events),
u AS (SELECT count(DISTINCT coalesce(user_id, 'unknown'))::BIGINT AS total_users FROM user_behaviors)
SELECT total_campaigns, total_users, total_impressions, total_clicks,
       CAST(printf('%.2f', rev) AS DOUBLE) AS total_revenue,
       CAST(printf('%.2f', CASE WHEN total_impressions > 0 THEN total_clicks / total_impressions * 100 ELSE 0.0 END) AS DOUBLE) AS overall_ctr
FROM e, u
