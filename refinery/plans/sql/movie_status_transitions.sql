-- Rows per (status before, status after) of one full movie run.
WITH routed AS (
  SELECT DISTINCT movies FROM movie_bronze WHERE status = 'new' AND movies.RunTime IS NOT NULL
)
SELECT b.status AS status_before,
       CASE WHEN r.movies IS NOT NULL OR b.status = 'quarantined' THEN 'loaded'
            ELSE b.status END AS status_after,
       count(*)::BIGINT AS rows
FROM movie_bronze b LEFT JOIN routed r ON b.movies IS NOT DISTINCT FROM r.movies
GROUP BY ALL
