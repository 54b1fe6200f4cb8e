-- Distinct daily keys of the events against serving rows.
WITH s AS (SELECT count(*)::BIGINT AS source_count FROM (
             SELECT DISTINCT campaign_id, CAST(timezone('UTC', "timestamp") AS DATE), platform FROM campaign_events
             WHERE "timestamp" IS NOT NULL AND campaign_id IS NOT NULL AND platform IS NOT NULL)),
     t AS (SELECT count(*)::BIGINT AS target_count FROM serving_daily_metrics)
SELECT source_count, target_count, source_count = target_count AS healthy FROM s, t
