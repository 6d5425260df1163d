-- Clean landed lines, and the other lines once per user row that their device text names.
WITH p AS (
  SELECT value, coalesce(json_valid(value), false) AS valid FROM tracker_raw
), e AS (
  SELECT value, CASE WHEN valid THEN json_extract_string(value, '$.device_id') END AS dev,
         CASE WHEN valid THEN TRY_CAST(json_extract_string(value, '$.steps') AS INTEGER) END AS steps,
         CASE WHEN valid THEN TRY_STRPTIME(replace(json_extract_string(value, '$.time'), 'T', ' '),
                                           '%Y-%m-%d %H:%M:%S') END AS eventtime,
         CASE WHEN valid THEN json_extract_string(value, '$.name') END AS name
  FROM p
), c AS (
  SELECT *, coalesce(regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL, false) AS clean
  FROM e
)
SELECT value, CAST(dev AS INTEGER) AS device_id, steps, eventtime, name, CAST(eventtime AS DATE) AS p_eventdate
FROM c WHERE clean
UNION ALL
SELECT value, CASE WHEN regexp_full_match(u.device_id, '[+-]?[0-9]+') THEN TRY_CAST(u.device_id AS INTEGER) END,
       steps, eventtime, c.name, CAST(eventtime AS DATE)
FROM c JOIN tracker_users u ON dev = u.user_id WHERE NOT clean
