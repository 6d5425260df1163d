-- One-row audit under the runtime rule.
WITH typed AS (
  SELECT movies,
         TRY_CAST(movies.Id AS INTEGER) IS NOT NULL AND movies.Title IS NOT NULL
         AND movies.Overview IS NOT NULL
         AND TRY_CAST(trunc(movies.Budget) AS BIGINT) IS NOT NULL
         AND TRY_CAST(trunc(movies.Revenue) AS BIGINT) IS NOT NULL
         AND TRY_CAST(movies.RunTime AS INTEGER) IS NOT NULL
         AND movies.Price IS NOT NULL AND NOT isnan(movies.Price) AS complete
  FROM movie_bronze WHERE status = 'new'
), uniq AS (SELECT DISTINCT movies FROM typed)
SELECT (SELECT count(*) FROM typed)::BIGINT AS total_rows,
       (SELECT count(*) FILTER (WHERE complete) FROM typed)::BIGINT AS complete_rows,
       count(*)::BIGINT AS distinct_rows,
       count(*) FILTER (WHERE movies.RunTime >= 0)::BIGINT AS clean_rows,
       count(*) FILTER (WHERE movies.RunTime < 0)::BIGINT AS quarantined_rows,
       count(*) FILTER (WHERE movies.RunTime IS NULL)::BIGINT AS unrouted_rows
FROM uniq
