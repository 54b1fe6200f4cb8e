-- Latest record time per table, whole seconds behind 2026-03-30 (floored) and a stale flag (over 1 hour).
WITH l AS (
  SELECT 'campaign_events' AS table_name, max(processed_at) AS latest_at FROM campaign_events
  UNION ALL SELECT 'user_behaviors', max("timestamp") FROM user_behaviors
  UNION ALL SELECT 'event_messages', max("timestamp") FROM event_messages
  UNION ALL SELECT 'serving_daily_metrics', max(updated_at) FROM serving_daily_metrics)
SELECT table_name, latest_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(latest_at)) / 1000000) AS BIGINT) AS lag_seconds,
       latest_at IS NULL OR floor((epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(latest_at)) / 1000000) > 3600 AS stale
FROM l
