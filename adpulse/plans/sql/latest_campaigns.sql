-- Newest row per non-empty campaign id (ties by full row, any one).
SELECT campaign_id, name, type, budget, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC) AS rn
  FROM campaigns WHERE campaign_id <> '') WHERE rn = 1
