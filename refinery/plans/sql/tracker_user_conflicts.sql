-- User ids listed more than once in the lookup.
SELECT user_id, count(*)::BIGINT AS rows, count(DISTINCT device_id)::BIGINT AS devices
FROM tracker_users GROUP BY user_id HAVING count(*) >= 2
