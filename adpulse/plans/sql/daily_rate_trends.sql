-- Mean stored ctr and cvr per date and campaign.
SELECT "date", campaign_id, avg(CAST(ctr AS DOUBLE)) AS avg_ctr, avg(CAST(cvr AS DOUBLE)) AS avg_cvr
FROM serving_daily_metrics GROUP BY 1, 2
