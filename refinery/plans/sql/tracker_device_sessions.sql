-- Sessions per device: runs of events at most 30 minutes apart.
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
, g AS (
  SELECT *, lag(eventtime) OVER (PARTITION BY device_id ORDER BY eventtime, value) AS prev_t
  FROM events
), s AS (
  SELECT *, CASE WHEN prev_t IS NULL OR epoch_us(eventtime) - epoch_us(prev_t) > 1800000000
                 THEN eventtime END AS start_t
  FROM g
), a AS (
  SELECT *, max(start_t) OVER (PARTITION BY device_id ORDER BY eventtime, value
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM s
)
SELECT device_id, session_start, max(eventtime) AS session_end,
       floor((epoch_us(max(eventtime)) - epoch_us(session_start)) / 1000000)::BIGINT
         AS duration_seconds,
       count(*)::BIGINT AS events, sum(steps)::BIGINT AS total_steps
FROM a GROUP BY device_id, session_start
