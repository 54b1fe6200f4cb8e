-- Hourly campaign totals; is_late marks windows whose last millisecond is before 2026-03-30.
WITH e AS (SELECT *, to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS window_start
           FROM campaign_events WHERE "timestamp" IS NOT NULL)
SELECT campaign_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE event_type = 'impression')::BIGINT AS impressions,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
       count(*) FILTER (WHERE event_type = 'conversion')::BIGINT AS conversions,
       coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE), 0.0) AS total_revenue,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       window_start + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND < TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_late
FROM e GROUP BY campaign_id, window_start
