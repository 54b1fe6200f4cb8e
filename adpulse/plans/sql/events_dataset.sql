-- The 10-column events dataset for the 7 days before 2026-03-30.
SELECT event_id, user_id, campaign_id, event_type, platform, "timestamp", revenue, country, device_type, processed_at
FROM campaign_events
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-30 00:00:00+00'
