-- Rows and revenue per stored event type.
SELECT event_type, count(*)::BIGINT AS event_count, CAST(sum(CAST(revenue AS DECIMAL(38,12))) AS DOUBLE) AS total_revenue
FROM campaign_events GROUP BY event_type
