-- Conversions on or after 2026-03-20 (UTC).
SELECT count(*)::BIGINT AS conversions FROM campaign_events
WHERE event_type = 'conversion' AND "timestamp" >= TIMESTAMPTZ '2026-03-20 00:00:00+00'
