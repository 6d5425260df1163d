-- Distinct payloads quarantined after marking, runtime made positive.
WITH marks AS (
  SELECT DISTINCT movies,
         CASE WHEN movies.RunTime >= 0 THEN 'loaded' ELSE 'quarantined' END AS new_status
  FROM movie_bronze WHERE status = 'new' AND movies.RunTime IS NOT NULL
), quarantined AS (
  SELECT DISTINCT b.movies
  FROM movie_bronze b LEFT JOIN marks m ON b.movies IS NOT DISTINCT FROM m.movies
  WHERE coalesce(m.new_status, b.status) = 'quarantined'
)
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS Title,
       movies.Overview AS Overview,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget,
       TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue,
       TRY_CAST(abs(movies.RunTime) AS INTEGER) AS RunTime,
       CAST(movies.Price AS FLOAT) AS Price, movies
FROM quarantined
