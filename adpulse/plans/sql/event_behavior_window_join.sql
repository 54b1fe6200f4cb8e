-- Event x behaviour pairs of one user in the same epoch-aligned 10-minute window.
WITH e AS (SELECT *, to_timestamp(floor(epoch_us("timestamp") / 600000000) * 600) AS w FROM campaign_events
           WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
b AS (SELECT *, to_timestamp(floor(epoch_us("timestamp") / 600000000) * 600) AS w FROM user_behaviors
      WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT e.user_id, e.campaign_id, e.event_type, b.event_name AS behavior_event, e."timestamp",
       coalesce(e.revenue, 0.0) AS revenue, b.session_id, e.w AS window_start
FROM e JOIN b ON e.user_id = b.user_id AND e.w = b.w
