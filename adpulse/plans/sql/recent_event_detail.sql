-- Detail rows newer than 24 hours before 2026-03-30, plus rows without a time.
SELECT event_id, campaign_id, event_type, "timestamp", revenue FROM campaign_events
WHERE "timestamp" IS NULL OR "timestamp" > TIMESTAMPTZ '2026-03-29 00:00:00+00'
