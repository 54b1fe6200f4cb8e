-- Running campaign totals that restart after more than one hour without events.
WITH e AS (SELECT campaign_id, event_id, "timestamp", CAST(revenue AS DECIMAL(38,12)) AS rev,
                  lag("timestamp") OVER (PARTITION BY campaign_id ORDER BY "timestamp", event_id NULLS FIRST) AS prev
           FROM campaign_events WHERE campaign_id IS NOT NULL AND "timestamp" IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                 OVER (PARTITION BY campaign_id ORDER BY "timestamp", event_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
      FROM e)
SELECT campaign_id, event_id, "timestamp",
       min("timestamp") OVER (PARTITION BY campaign_id, run) AS run_start,
       count(*) OVER w AS run_events,
       coalesce(CAST(sum(rev) OVER w AS DOUBLE), 0.0) AS run_revenue
FROM r
WINDOW w AS (PARTITION BY campaign_id, run ORDER BY "timestamp", event_id NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
