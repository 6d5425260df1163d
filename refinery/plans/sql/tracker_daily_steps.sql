-- Events and steps per device and day over distinct usable events.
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
SELECT device_id, event_date, count(*)::BIGINT AS events, sum(steps)::BIGINT AS total_steps
FROM events GROUP BY ALL
