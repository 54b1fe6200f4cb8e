-- Per user activity sessions (a gap over 30 minutes starts a new one) with window metrics.
WITH e AS (SELECT user_id, "timestamp", event_type, revenue,
                  lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS prev
           FROM campaign_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM e),
t AS (SELECT user_id, min("timestamp") AS window_start, max("timestamp") + INTERVAL 30 MINUTE AS window_end,
             count(*)::BIGINT AS event_count,
             count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
             count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
             count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
             count(*) FILTER (WHERE event_type = 'install')::BIGINT AS installs,
             count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
             coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS rev
      FROM s GROUP BY user_id, sid)
SELECT user_id, window_start, window_end, event_count, impressions, clicks, conversions, installs, purchases,
       CAST(printf('%.2f', rev) AS DOUBLE) AS revenue,
       CAST(printf('%.2f', CASE WHEN impressions > 0 THEN clicks / impressions * 100 ELSE 0.0 END) AS DOUBLE) AS ctr_percent,
       CAST(printf('%.2f', CASE WHEN clicks > 0 THEN conversions / clicks * 100 ELSE 0.0 END) AS DOUBLE) AS cvr_percent,
       CAST(printf('%.2f', CASE WHEN impressions > 0 THEN rev / impressions * 1000 ELSE 0.0 END) AS DOUBLE) AS cpm
FROM t
