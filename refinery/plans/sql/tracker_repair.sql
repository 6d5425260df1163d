-- Quarantined events whose device text is a user id, with that user's device.
WITH e AS (
  SELECT value,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.device_id') END AS dev,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.steps') END AS steps,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.time') END AS t,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.name') END AS name
  FROM tracker_bronze WHERE status = 'quarantined'
)
SELECT e.value,
       CASE WHEN regexp_full_match(u.device_id, '[+-]?[0-9]+')
            THEN TRY_CAST(u.device_id AS INTEGER) END AS device_id,
       TRY_CAST(e.steps AS INTEGER) AS steps,
       TRY_STRPTIME(replace(trim(e.t), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS eventtime, e.name,
       CAST(TRY_STRPTIME(replace(trim(e.t), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS DATE) AS p_eventdate
FROM e JOIN tracker_users u ON e.dev = u.user_id
