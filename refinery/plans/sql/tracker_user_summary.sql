-- Activity per lookup user with an integer device.
WITH e AS (
  SELECT DISTINCT value,
         json_extract_string(value, '$.device_id') AS dev,
         TRY_CAST(json_extract_string(value, '$.steps') AS INTEGER) AS steps,
         TRY_STRPTIME(replace(trim(json_extract_string(value, '$.time')), 'T', ' '),
                      '%Y-%m-%d %H:%M:%S') AS eventtime
  FROM tracker_bronze
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
), events AS (
  SELECT value, TRY_CAST(dev AS INTEGER) AS device_id, steps, eventtime,
         CAST(eventtime AS DATE) AS event_date
  FROM e
  WHERE regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL
    AND eventtime IS NOT NULL
)
, per AS (
  SELECT device_id, count(*)::BIGINT AS events, count(DISTINCT event_date)::BIGINT AS active_days,
         sum(steps)::BIGINT AS total_steps
  FROM events GROUP BY ALL
), users AS (
  SELECT user_id, name, TRY_CAST(device_id AS INTEGER) AS device_id FROM tracker_users
  WHERE regexp_full_match(device_id, '[+-]?[0-9]+') AND TRY_CAST(device_id AS INTEGER) IS NOT NULL
)
SELECT u.user_id, u.name, u.device_id, coalesce(p.events, 0)::BIGINT AS events,
       coalesce(p.active_days, 0)::BIGINT AS active_days, p.total_steps,
       CASE WHEN coalesce(p.active_days, 0) > 0 THEN p.total_steps / p.active_days END
         AS mean_daily_steps
FROM users u LEFT JOIN per p ON u.device_id = p.device_id
