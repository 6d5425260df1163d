-- Loaded when the payload matches a new row with a runtime, or the row was quarantined.
WITH routed AS (
  SELECT DISTINCT movies FROM movie_bronze
  WHERE status = 'new' AND movies.RunTime IS NOT NULL
)
SELECT b.datasource, b.ingesttime, b.movies,
       CASE WHEN r.movies IS NOT NULL OR b.status = 'quarantined' THEN 'loaded'
            ELSE b.status END AS status
FROM movie_bronze b LEFT JOIN routed r ON b.movies IS NOT DISTINCT FROM r.movies
