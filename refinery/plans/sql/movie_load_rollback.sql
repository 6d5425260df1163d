-- Loaded records that some row of a day other than the latest load day also delivered.
WITH b AS (SELECT movies, status, CAST(timezone('UTC', ingesttime) AS DATE) AS day FROM movie_bronze),
d AS (
  SELECT movies FROM b GROUP BY movies
  HAVING bool_or(coalesce(status = 'loaded', false))
     AND bool_or(day IS DISTINCT FROM (SELECT max(day) FROM b WHERE status = 'loaded'))
)
SELECT CASE WHEN movies.Id BETWEEN -2147483648 AND 2147483647 THEN CAST(movies.Id AS INTEGER) END AS movie_id,
       movies.Title AS Title, movies.Overview AS Overview,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget, TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue,
       CAST(abs(movies.RunTime) AS INTEGER) AS RunTime, CAST(movies.Price AS FLOAT) AS Price, movies
FROM d
