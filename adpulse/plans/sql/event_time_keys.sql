-- Time and grouping keys per event.
SELECT event_id, epoch_ms("timestamp") AS epoch_ms,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:00:00') AS hour_label,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS iso_time,
       coalesce(campaign_id, '') || '_' || coalesce(platform, '') AS campaign_platform
FROM campaign_events
