-- First and last event and the longest gap per device.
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
, gaps AS (
  SELECT device_id, eventtime,
         floor(epoch_us(eventtime) - epoch_us(lag(eventtime) OVER (
           PARTITION BY device_id ORDER BY eventtime, value))) AS gap_us
  FROM events
)
SELECT device_id, count(*)::BIGINT AS events, min(eventtime) AS first_event,
       max(eventtime) AS last_event, floor(max(gap_us) / 1000000)::BIGINT AS max_gap_seconds
FROM gaps GROUP BY ALL
