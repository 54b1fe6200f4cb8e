-- Conversion and purchase events.
SELECT event_id, user_id, campaign_id, event_type, platform, "timestamp", revenue FROM campaign_events
WHERE event_type IN ('conversion', 'purchase')
