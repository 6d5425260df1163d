-- Bronze rows that belong to no device or id of user u-7 and, where no known id tells, lack the user's name.
WITH u AS (
  SELECT lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS id,
         lower(regexp_replace(device_id, '^\s+|\s+$', '', 'g')) AS device, name
  FROM tracker_users
), own AS (SELECT * FROM u WHERE id = 'u-7'),
b AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                 THEN lower(regexp_replace(json_extract_string(value, '$.device_id'), '^\s+|\s+$', '', 'g')) END AS device
  FROM tracker_bronze
)
SELECT datasource, ingesttime, status, value, p_ingestdate FROM b
WHERE NOT coalesce(device = 'u-7', false)
  AND NOT EXISTS (SELECT 1 FROM own WHERE own.device = b.device)
  AND NOT (NOT EXISTS (SELECT 1 FROM u WHERE u.id = b.device OR u.device = b.device)
           AND EXISTS (SELECT 1 FROM own WHERE own.name <> '' AND contains(b.value, own.name)))
