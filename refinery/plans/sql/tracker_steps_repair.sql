-- Usable events with negative steps replaced by the mean of the device's nearest good readings.
WITH e AS (
  SELECT DISTINCT value,
         json_extract_string(value, '$.device_id') AS dev,
         json_extract_string(value, '$.name') AS name,
         TRY_CAST(json_extract_string(value, '$.steps') AS INTEGER) AS steps,
         TRY_STRPTIME(replace(trim(json_extract_string(value, '$.time')), 'T', ' '),
                      '%Y-%m-%d %H:%M:%S') AS eventtime
  FROM tracker_bronze
  WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
), near AS (
  SELECT *, CASE WHEN steps >= 0 THEN steps END AS good, TRY_CAST(dev AS INTEGER) AS device_id
  FROM e
  WHERE regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL
    AND eventtime IS NOT NULL
), sides AS (
  SELECT *,
         last_value(good IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
         first_value(good IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b
  FROM near WINDOW w AS (PARTITION BY device_id ORDER BY eventtime, value)
)
SELECT value, device_id,
       CASE WHEN steps < 0 THEN CAST((CAST(coalesce(a, b) AS BIGINT) + coalesce(b, a)) // 2 AS INTEGER)
            ELSE steps END AS steps,
       eventtime, name, CAST(eventtime AS DATE) AS p_eventdate, coalesce(steps < 0, false) AS repaired
FROM sides
