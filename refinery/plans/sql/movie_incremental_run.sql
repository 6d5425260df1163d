-- Distinct new payloads with a runtime that no loaded row holds, runtime made positive.
WITH candidates AS (
  SELECT DISTINCT movies FROM movie_bronze
  WHERE status = 'new' AND movies.RunTime IS NOT NULL
), existing AS (SELECT DISTINCT movies FROM movie_bronze WHERE status = 'loaded')
SELECT TRY_CAST(c.movies.Id AS INTEGER) AS movie_id, c.movies.Title AS Title,
       c.movies.Overview AS Overview,
       TRY_CAST(trunc(c.movies.Budget) AS BIGINT) AS Budget,
       TRY_CAST(trunc(c.movies.Revenue) AS BIGINT) AS Revenue,
       TRY_CAST(abs(c.movies.RunTime) AS INTEGER) AS RunTime,
       CAST(c.movies.Price AS FLOAT) AS Price, c.movies
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.movies IS NOT DISTINCT FROM c.movies)
