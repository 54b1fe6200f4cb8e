-- KPIs per current campaign type ('unknown' without a row or type) and platform, with matched budgets.
WITH c AS (SELECT campaign_id, type, budget FROM (
             SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC) AS rn
             FROM campaigns WHERE campaign_id <> '') WHERE rn = 1),
j AS (SELECT coalesce(c.type, 'unknown') AS campaign_type, e.platform, e.event_type, e.revenue,
             c.campaign_id AS matched, c.budget
      FROM campaign_events e LEFT JOIN c ON e.campaign_id = c.campaign_id),
k AS (SELECT campaign_type, platform,
             count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
             count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
             count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
             coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS revenue
      FROM j GROUP BY 1, 2),
b AS (SELECT campaign_type, platform, count(*)::BIGINT AS campaigns, sum(budget) AS budget FROM (
        SELECT DISTINCT campaign_type, platform, matched, budget FROM j WHERE matched IS NOT NULL) GROUP BY 1, 2)
SELECT k.campaign_type, k.platform, impressions, clicks, conversions, revenue,
       CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0.0 END AS ctr,
       CASE WHEN clicks > 0 THEN conversions / clicks ELSE 0.0 END AS cvr,
       coalesce(b.campaigns, 0)::BIGINT AS campaigns, b.budget
FROM k LEFT JOIN b ON k.campaign_type IS NOT DISTINCT FROM b.campaign_type AND k.platform IS NOT DISTINCT FROM b.platform
