-- Serving rows by campaign, date and platform.
SELECT campaign_id, "date", platform, impressions, clicks, conversions, revenue, ctr, cvr FROM serving_daily_metrics
