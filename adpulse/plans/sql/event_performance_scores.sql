-- Score per event: type base plus capped revenue bonus, capped at 100.
SELECT event_id, event_type, revenue,
       least(CASE event_type WHEN 'impression' THEN 1.0 WHEN 'click' THEN 10.0 WHEN 'install' THEN 30.0
                             WHEN 'conversion' THEN 50.0 WHEN 'purchase' THEN 100.0 ELSE 0.0 END
             + least(2 * coalesce(revenue, 0.0), 50.0), 100.0) AS score
FROM campaign_events
