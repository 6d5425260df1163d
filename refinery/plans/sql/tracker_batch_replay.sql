-- Per load date of new rows: rows, clean, quarantined, and (quarantined row, user) pairs.
WITH p AS (
  SELECT p_ingestdate AS run_date,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.device_id') END AS dev
  FROM tracker_bronze WHERE status = 'new'
), c AS (
  SELECT run_date, dev,
         coalesce(regexp_full_match(dev, '[+-]?[0-9]+') AND TRY_CAST(dev AS INTEGER) IS NOT NULL,
                  false) AS clean
  FROM p
), pairs AS (
  SELECT c.run_date, count(*) AS repaired
  FROM c JOIN tracker_users u ON c.dev = u.user_id WHERE NOT c.clean GROUP BY c.run_date
)
SELECT c.run_date, count(*)::BIGINT AS new_rows,
       count(*) FILTER (WHERE clean)::BIGINT AS clean_rows,
       count(*) FILTER (WHERE NOT clean)::BIGINT AS quarantined_rows,
       coalesce(any_value(pairs.repaired), 0)::BIGINT AS repaired_rows
FROM c LEFT JOIN pairs USING (run_date) GROUP BY c.run_date
