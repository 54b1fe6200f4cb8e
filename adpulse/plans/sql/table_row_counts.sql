-- Rows per table with its kind.
SELECT 'campaign_events' AS table_name, count(*)::BIGINT AS row_count, 'events' AS table_type FROM campaign_events
UNION ALL SELECT 'user_profiles', count(*)::BIGINT, 'dimension' FROM user_profiles
UNION ALL SELECT 'user_behaviors', count(*)::BIGINT, 'events' FROM user_behaviors
UNION ALL SELECT 'campaigns', count(*)::BIGINT, 'dimension' FROM campaigns
