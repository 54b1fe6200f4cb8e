-- Events of the campaign with the most rows (smallest id on a tie) on ios.
WITH top AS (SELECT campaign_id FROM campaign_events WHERE campaign_id IS NOT NULL
             GROUP BY campaign_id ORDER BY count(*) DESC, campaign_id LIMIT 1)
SELECT event_id, user_id, campaign_id, event_type, platform, "timestamp", revenue FROM campaign_events
WHERE campaign_id = (SELECT campaign_id FROM top) AND platform = 'ios'
