-- Distinct new payloads whose truncated budget is under 1,000,000.
SELECT DISTINCT TRY_CAST(movies.Id AS INTEGER) AS movie_id, movies.Title AS movie_title,
       TRY_CAST(trunc(movies.Budget) AS BIGINT) AS budget, movies
FROM movie_bronze
WHERE status = 'new' AND TRY_CAST(trunc(movies.Budget) AS BIGINT) < 1000000
ORDER BY movie_id ASC NULLS FIRST
