-- Bronze after validation: rows marked by the cleanliness of a new row with the same text.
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
)
SELECT b.datasource, b.ingesttime, coalesce(m.new_status, b.status) AS status, b.value,
       b.p_ingestdate
FROM tracker_bronze b LEFT JOIN marks m ON b.value = m.value
