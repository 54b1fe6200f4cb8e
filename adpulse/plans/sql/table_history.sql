-- One row per profile commit (distinct updated_at, numbered from 1): rows written, keys new in it, operation.
WITH p AS (SELECT * FROM user_profiles WHERE user_id <> ''),
v AS (SELECT updated_at, dense_rank() OVER (ORDER BY updated_at) AS version FROM (SELECT DISTINCT updated_at FROM p)),
f AS (SELECT user_id, min(updated_at) AS first_at FROM p GROUP BY user_id),
per AS (SELECT updated_at, count(*)::BIGINT AS records, count(DISTINCT user_id) AS keys FROM p GROUP BY updated_at),
nk AS (SELECT first_at AS updated_at, count(*)::BIGINT AS new_keys FROM f GROUP BY first_at)
SELECT v.version::BIGINT AS version, v.updated_at AS committed_at,
       CASE WHEN coalesce(nk.new_keys, 0) = per.keys THEN 'append' ELSE 'upsert' END AS operation,
       per.records, coalesce(nk.new_keys, 0)::BIGINT AS new_keys
FROM v JOIN per USING (updated_at) LEFT JOIN nk USING (updated_at)
