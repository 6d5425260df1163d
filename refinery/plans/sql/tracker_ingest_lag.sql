-- Per load date: rows, rows with a lag, rows over a day late, and the largest lag.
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
, l AS (
  SELECT p_ingestdate,
         epoch_us(timezone('UTC', ingesttime)) - epoch_us(eventtime) AS lag_us
  FROM c
)
SELECT p_ingestdate, count(*)::BIGINT AS rows, count(lag_us)::BIGINT AS timed_rows,
       count(*) FILTER (WHERE lag_us > 86400000000)::BIGINT AS late_rows,
       floor(max(lag_us) / 1000000)::BIGINT AS max_lag_seconds
FROM l GROUP BY ALL
