-- Clean payloads (new, runtime >= 0) plus payloads quarantined after marking, typed.
WITH new_rows AS (
  SELECT movies FROM movie_bronze WHERE status = 'new'
), marks AS (
  SELECT DISTINCT movies,
         CASE WHEN movies.RunTime >= 0 THEN 'loaded' ELSE 'quarantined' END AS new_status
  FROM new_rows WHERE movies.RunTime IS NOT NULL
), marked AS (
  SELECT b.movies, coalesce(m.new_status, b.status) AS status
  FROM movie_bronze b LEFT JOIN marks m ON b.movies IS NOT DISTINCT FROM m.movies
), chosen AS (
  SELECT DISTINCT movies, false AS repaired FROM new_rows WHERE movies.RunTime >= 0
  UNION ALL
  SELECT DISTINCT movies, true AS repaired FROM marked WHERE status = 'quarantined'
)
SELECT TRY_CAST(movies.Id AS INTEGER) AS movie_id,
       movies.Title AS Title,
       movies.Overview AS Overview,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS Budget,
       TRY_CAST(trunc(movies.Revenue) AS BIGINT) AS Revenue,
       CASE WHEN repaired THEN TRY_CAST(abs(movies.RunTime) AS INTEGER)
            ELSE TRY_CAST(movies.RunTime AS INTEGER) END AS RunTime,
       CAST(movies.Price AS FLOAT) AS Price,
       movies
FROM chosen
ORDER BY movie_id DESC NULLS LAST
