-- Mean stored ctr and exact revenue per campaign.
SELECT campaign_id, avg(CAST(ctr AS DOUBLE)) AS avg_ctr, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM serving_daily_metrics GROUP BY campaign_id
