-- Forms of the device field per status: rows and distinct texts.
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
SELECT CASE WHEN NOT valid THEN 'malformed'
            WHEN dev IS NULL THEN 'missing'
            WHEN regexp_replace(dev, '\s', '', 'g') = '' THEN 'empty'
            WHEN clean THEN 'integer'
            WHEN starts_with(dev, 'u-') THEN 'user_id'
            ELSE 'other' END AS kind,
       status, count(*)::BIGINT AS rows, count(DISTINCT value)::BIGINT AS values
FROM c GROUP BY ALL
