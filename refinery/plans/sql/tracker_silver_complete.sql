-- Clean new events plus events quarantined after marking repaired through the lookup.
WITH p AS (
  SELECT *,
         coalesce(json_valid(value), false)
           AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AS valid,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.device_id') END AS dev,
         CASE WHEN json_valid(value)
              THEN TRY_CAST(json_extract_string(value, '$.steps') AS INTEGER) END AS steps,
         CASE WHEN json_valid(value)
              THEN TRY_STRPTIME(replace(trim(json_extract_string(value, '$.time')), 'T', ' '),
                                '%Y-%m-%d %H:%M:%S') END AS eventtime,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.name') END AS name
  FROM tracker_bronze
), c AS (
  SELECT *, coalesce(regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL,
                     false) AS clean
  FROM p
)
, marks AS (
  SELECT DISTINCT value, CASE WHEN clean THEN 'loaded' ELSE 'quarantined' END AS new_status
  FROM c WHERE status = 'new'
), marked AS (
  SELECT c.*, coalesce(m.new_status, c.status) AS marked_status
  FROM c LEFT JOIN marks m ON c.value = m.value
)
SELECT value, TRY_CAST(dev AS INTEGER) AS device_id, steps, eventtime, name,
       CAST(eventtime AS DATE) AS p_eventdate
FROM c WHERE status = 'new' AND clean
UNION ALL
SELECT m.value,
       CASE WHEN regexp_full_match(u.device_id, '[+-]?[0-9]+')
            THEN TRY_CAST(u.device_id AS INTEGER) END,
       m.steps, m.eventtime, m.name, CAST(m.eventtime AS DATE)
FROM marked m JOIN tracker_users u ON m.dev = u.user_id
WHERE m.marked_status = 'quarantined'
