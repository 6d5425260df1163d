-- New events whose device text is missing or not an integer within 32 bits.
WITH e AS (
  SELECT value,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.device_id') END AS dev,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.steps') END AS steps,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.time') END AS t,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.name') END AS name
  FROM tracker_bronze WHERE status = 'new'
)
SELECT value, dev AS device_id, TRY_CAST(steps AS INTEGER) AS steps,
       TRY_STRPTIME(replace(trim(t), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS eventtime, name,
       CAST(TRY_STRPTIME(replace(trim(t), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS DATE) AS p_eventdate
FROM e
WHERE NOT coalesce(regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL,
                   false)
