-- Every bronze row; rows whose payload equals a new row's payload are re-marked.
WITH marks AS (
  SELECT DISTINCT movies,
         CASE WHEN movies.RunTime >= 0 THEN 'loaded' ELSE 'quarantined' END AS new_status
  FROM movie_bronze WHERE status = 'new' AND movies.RunTime IS NOT NULL
)
SELECT b.datasource, b.ingesttime, b.movies, coalesce(m.new_status, b.status) AS status
FROM movie_bronze b LEFT JOIN marks m ON b.movies IS NOT DISTINCT FROM m.movies
