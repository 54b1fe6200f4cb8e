-- Events of the UTC day 2026-03-10.
SELECT event_id, user_id, campaign_id, event_type, platform, "timestamp", revenue FROM campaign_events
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-11 00:00:00+00'
