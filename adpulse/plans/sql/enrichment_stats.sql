-- Distinct non-empty lookup keys per dimension.
SELECT (SELECT count(DISTINCT user_id) FROM user_profiles WHERE user_id <> '')::BIGINT AS user_profiles_loaded,
       (SELECT count(DISTINCT campaign_id) FROM campaigns WHERE campaign_id <> '')::BIGINT AS campaigns_loaded,
       (SELECT count(DISTINCT user_id) FROM user_behaviors WHERE user_id <> '')::BIGINT AS user_behaviors_loaded
