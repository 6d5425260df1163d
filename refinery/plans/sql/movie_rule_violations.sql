-- One row per distinct new payload and rule it breaks.
WITH p AS (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new'),
r AS (
  SELECT movies, 'runtime_negative' AS rule FROM p WHERE movies.RunTime < 0
  UNION ALL SELECT movies, 'runtime_missing' FROM p WHERE movies.RunTime IS NULL
  UNION ALL SELECT movies, 'budget_below_floor' FROM p
    WHERE TRY_CAST(trunc(movies.Budget) AS BIGINT) < 1000000
  UNION ALL SELECT movies, 'budget_missing' FROM p WHERE movies.Budget IS NULL
  UNION ALL SELECT movies, 'id_unusable' FROM p WHERE TRY_CAST(movies.Id AS INTEGER) IS NULL
  UNION ALL SELECT movies, 'money_over_32_bits' FROM p
    WHERE trunc(movies.Budget) > 2147483647 OR trunc(movies.Revenue) > 2147483647
)
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title, rule, movies FROM r
